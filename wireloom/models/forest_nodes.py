"""Flat array representation of a forest's nodes, for vectorized tree traversal."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Small enough for the working arrays to fit in the CPU cache.
TRAVERSAL_BATCH_SIZE = 4096

Edges = Sequence[np.ndarray]


def _get_bit_offsets(edges: Edges) -> tuple[int, int]:
    """Return the bit offsets of the bin and child fields in a packed node."""
    bin_shift = len(edges).bit_length()
    return bin_shift, bin_shift + max(map(len, edges)).bit_length()


def flatten(nodes: pa.Table, features: int, classes: int) -> dict:
    """Convert a node table to arguments for ``vote``. ``edges`` holds each feature's thresholds.

    Roots come first and siblings are adjacent. Each entry in ``steps`` packs, from the lowest bit,
    a node's feature index, a bin field and its left child index. Adding a bin above the node's
    threshold overflows the bin field, and the carry selects the right child. A leaf points to
    itself.
    """
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    indices = np.arange(len(nodes))
    node_ids = nodes["node"].to_numpy()
    children = np.stack([nodes[side].to_numpy() for side in ("left", "right")], axis=1)
    roots = np.flatnonzero(node_ids == 0)
    internal = np.flatnonzero(children[:, 0] >= 0)
    order = np.append(roots, (children + (indices - node_ids)[:, None])[internal])

    feature = nodes["feature"].to_numpy()
    threshold = nodes["threshold"].fill_null(0).to_numpy()
    nodes_by_feature = [internal[feature[internal] == i] for i in range(features)]
    edges = [np.unique(threshold[split_nodes]) for split_nodes in nodes_by_feature]
    bin_shift, child_shift = _get_bit_offsets(edges)
    steps = np.empty(len(nodes), np.int64)
    steps[order] = indices << child_shift
    steps[internal] = (len(roots) + 2 * np.arange(len(internal)) + 1) << child_shift
    for feature_idx, split_nodes in enumerate(nodes_by_feature):
        first_right_bin = (
            np.searchsorted(edges[feature_idx], threshold[split_nodes]) + 1
        )
        steps[split_nodes] += feature_idx - (first_right_bin << bin_shift)

    weights = nodes["weights"].combine_chunks().flatten().to_numpy()
    weights = weights.reshape(len(nodes), -1)[order, :classes]
    # A tree with an empty bootstrap sample has zero weights, so give it a uniform distribution.
    weights = weights + (weights.sum(axis=1, keepdims=True) == 0)
    return {
        "trees": len(roots),
        "edges": edges,
        "steps": steps[order],
        "shares": weights / weights.sum(axis=1, keepdims=True),
    }


def edges_below(columns: np.ndarray, edges: Edges) -> np.ndarray:
    """Return one row of bin indices per feature, by counting the edges below each value."""
    return np.array(list(map(np.searchsorted, edges, columns)), np.uint32)


def vote(
    bins: np.ndarray,
    depth: int,
    trees: int,
    edges: Edges,
    steps: np.ndarray,
    shares: np.ndarray,
) -> np.ndarray:
    """Average the leaf class probabilities over all trees for each column of ``bins``."""
    bin_shift, child_shift = _get_bit_offsets(edges)
    votes = np.zeros((bins.shape[1], shares.shape[1]))
    for start in range(0, len(votes), TRAVERSAL_BATCH_SIZE):
        batch = slice(start, start + TRAVERSAL_BATCH_SIZE)
        shifted_bins = bins[:, batch].T.ravel().astype(np.int64) << bin_shift
        row_offsets = np.arange(0, len(shifted_bins), len(bins))
        for root in range(trees):
            current_nodes = np.full(len(row_offsets), root)
            for _ in range(depth):
                current_nodes = steps.take(current_nodes, mode="clip")
                feature_indices = current_nodes & (2**bin_shift - 1)
                feature_indices += row_offsets
                current_nodes += shifted_bins.take(feature_indices, mode="clip")
                current_nodes >>= child_shift
            votes[batch] += shares.take(current_nodes, axis=0)
    return votes / trees
