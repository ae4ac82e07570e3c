"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, 2006), and exact verification.

Sets are banded by size, in powers of two. Each band partitions the hash domain into groups, and
each group into three parts. A set's projection onto any two parts of a group is one signature, so
at least two shingles must differ to change all signatures of a group. Similar sets differ in too
few shingles to do that in every group, so they share a signature in the band of the smaller set.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from wireloom.llm.batches import (
    RaggedArray,
    bounds,
    splitmix64,
    parent_indices,
    local_indices,
)

NUM_PARTS = 3
PART_SUBSETS = tuple(combinations(range(NUM_PARTS), NUM_PARTS - 1))
MAX_CELLS_PER_CHUNK = 4_000_000


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band ``b`` covers ``2 ** (b - 1)`` to ``2 ** b - 1``."""
    return np.frexp(sizes)[1].astype(np.int64)


def _filter_sets(sets: RaggedArray, mask: np.ndarray) -> RaggedArray:
    return RaggedArray(sets.values[np.repeat(mask, sets.sizes)], sets.sizes[mask])


def _sum_over_subsets(part_values: np.ndarray) -> np.ndarray:
    parts = part_values.reshape(-1, NUM_PARTS)
    return np.stack(
        [sum(parts[:, part] for part in subset) for subset in PART_SUBSETS], axis=1
    )


def _select_prefix_signatures(
    sizes: np.ndarray, n_signatures: np.ndarray, max_distances: np.ndarray
) -> np.ndarray:
    """Return the indices of the signatures selected by prefix filtering.

    Each set's signatures are ranked by descending shingle count (``sizes``). The prefix is long
    enough that ``max_distances`` differing shingles cannot change every signature in it.

    Equal signatures have the same relative order in all sets, so the first one that two similar
    sets share is in both prefixes. Empty and nearly empty signatures, which collide across
    unrelated sets, are rarely needed.
    """
    # One differing shingle changes all but one signature of a group; the last requires a second.
    cost = np.zeros(sizes.shape, np.int8)
    group = np.arange(len(sizes))
    cost[group, sizes.argmax(axis=1)] = cost[
        group, NUM_PARTS - 1 - sizes[:, ::-1].argmin(axis=1)
    ] = 1
    order = np.argsort(
        parent_indices(n_signatures) * (sizes.max(initial=0) + 1) - sizes.ravel(),
        kind="stable",
    )
    cum_cost = bounds(cost.ravel()[order])
    return order[
        cum_cost[:-1]
        <= np.repeat(cum_cost[bounds(n_signatures)[:-1]] + max_distances, n_signatures)
    ]


def _band_signatures(
    sets: RaggedArray,
    bands: np.ndarray,
    max_match_sizes: np.ndarray,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray]:
    # Use 1.5x the groups the guarantee requires, so prefix filtering has signatures to choose from.
    n_groups = 1 + 2**bands * 3 * (100 - threshold_pct) // (4 * threshold_pct)
    n_parts = NUM_PARTS * n_groups
    high_bits = (sets.values >> 32).astype(np.int64)
    part_ids = high_bits * np.repeat(n_parts, sets.sizes) >> 32
    part_ids += np.repeat(bounds(n_parts)[:-1], sets.sizes)
    part_hashes = splitmix64(local_indices(n_parts) * 64 + np.repeat(bands, n_parts))
    np.add.at(part_hashes, part_ids, sets.values)

    signature_sizes = _sum_over_subsets(
        np.bincount(part_ids, minlength=len(part_hashes))
    )
    max_distances = (
        (sets.sizes + max_match_sizes) * (100 - threshold_pct) // (100 + threshold_pct)
    )
    prefix_indices = _select_prefix_signatures(signature_sizes, n_parts, max_distances)
    return (
        parent_indices(n_parts)[prefix_indices],
        _sum_over_subsets(part_hashes).ravel()[prefix_indices],
    )


def compute_signatures(
    sets: RaggedArray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and signatures.

    Any two sets with a Jaccard similarity of at least ``threshold_pct`` percent share a signature.
    """
    sizes = sets.sizes
    size_band = _size_band(sizes)
    lowest_band = _size_band(-(-sizes * threshold_pct // 100))
    band_results = []
    for band_offset in range((size_band - lowest_band).max(initial=0) + 1):
        is_eligible = (sizes > 0) & (size_band - band_offset >= lowest_band)
        bands = size_band[is_eligible] - band_offset
        max_match_sizes = (
            2**bands - 1 if band_offset else sizes[is_eligible] * 100 // threshold_pct
        )
        set_ids, signatures = _band_signatures(
            _filter_sets(sets, is_eligible), bands, max_match_sizes, threshold_pct
        )
        band_results.append((np.flatnonzero(is_eligible)[set_ids], signatures))
    set_ids, signatures = map(np.concatenate, zip(*band_results, strict=True))
    return set_ids, signatures.view(np.int64)


def _intersection_sizes(
    set_ids: np.ndarray, shingle_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes from (set, shingle) memberships sorted by shingle."""
    sizes = np.zeros((n_sets, n_sets), np.int32)
    is_rare = np.bincount(shingle_ids)[shingle_ids] <= n_sets // 16

    rare_set_ids = set_ids[is_rare]
    rare_shingle_ids = np.append(shingle_ids[is_rare], -1)
    left, offset = np.arange(len(rare_set_ids)), 1
    while len(left := left[rare_shingle_ids[left] == rare_shingle_ids[left + offset]]):
        np.add.at(
            sizes.ravel(),
            rare_set_ids[left] * n_sets + rare_set_ids[left + offset],
            np.int32(1),
        )
        offset += 1
    sizes += sizes.T

    set_ids = set_ids[~is_rare]
    shingle_ids = shingle_ids[~is_rare]
    column_ids = np.cumsum(np.diff(shingle_ids, prepend=shingle_ids[:1]) > 0)
    n_columns = column_ids.max(initial=-1) + 1
    chunk_width = max(MAX_CELLS_PER_CHUNK // n_sets, 1)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(column_ids, [start, start + chunk_width]))
        incidence = np.zeros((n_sets, min(chunk_width, n_columns - start)), np.float32)
        incidence[set_ids[chunk], column_ids[chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int32)
    return sizes


def find_similar_sets(
    sets: RaggedArray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the pairs of sets with a Jaccard similarity of at least ``threshold_pct`` percent.

    Returns parallel arrays of left indices, right indices and similarities.
    """
    order = np.argsort(sets.values)
    values = sets.values[order]
    set_ids = parent_indices(sets.sizes)[order]
    shingle_ids = bounds(values[1:] != values[:-1])
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    is_candidate = (
        100 * np.bincount(set_ids, is_shared, len(sets.sizes))
        >= threshold_pct * sets.sizes
    )
    candidates = np.flatnonzero(is_candidate)
    mask = is_shared & is_candidate[set_ids]
    if len(candidates) < 2:
        return candidates[:0], candidates[:0], np.empty(0)

    overlap_matrix = _intersection_sizes(
        bounds(is_candidate)[set_ids[mask]], shingle_ids[mask], len(candidates)
    )
    sizes = sets.sizes[candidates]
    left, right = np.nonzero(
        np.triu(overlap_matrix >= -(-threshold_pct * sizes // 100), 1)
    )
    intersection = overlap_matrix[left, right].astype(np.int64)
    union = sizes[left] + sizes[right] - intersection
    is_match = 100 * intersection >= threshold_pct * union
    return (
        candidates[left[is_match]],
        candidates[right[is_match]],
        intersection[is_match] / union[is_match],
    )


def spanning_forest(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fewer than ``n_nodes`` edges with the same connected components as the input edges."""
    root = np.arange(n_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    non_root_nodes = np.flatnonzero(root != np.arange(n_nodes))
    return root[non_root_nodes], non_root_nodes
