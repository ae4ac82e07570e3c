"""Executor-side boosting operations: route rows to tree nodes and aggregate their gradients.

The trees of a boosting round, one per class, are processed together. Their nodes are indexed
level by level, and a node that does not split passes its rows to a single child.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import iand
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

NO_SPLIT = 255

# Small enough for a block's working arrays to fit in the CPU cache.
ROWS_PER_BLOCK, FLOWS_PER_BLOCK = 8192, 65_536

# Rows and 64-leaf bitmask words scored per lookup, also sized for the CPU cache.
ROWS_PER_LOOKUP, WORDS_PER_LOOKUP = 256, 64

# Histograms are shuffled in chunks of this many nodes.
NODES_PER_CHUNK = 64

# Terms are quantized to this step so that their sums are exact and order-independent.
_QUANTIZATION_STEP = 2.0**-20

# An array's nonzero mask and nonzero values. Most histogram entries are zero.
SparseSums = tuple[np.ndarray, np.ndarray]

# Chunks are keyed by (active round index, first node). The validation loss uses a reserved key.
ChunkKey = tuple[int, int]
LOSS_KEY = (-1, 0)


class Level(NamedTuple):
    """Per-node splits for one level. Rows go right if their ``feature`` bin exceeds ``cut``."""

    feature: np.ndarray
    cut: np.ndarray


class Trees(NamedTuple):
    """The completed trees of one boosting round."""

    levels: list[Level]
    leaf_values: np.ndarray


class Step(NamedTuple):
    """One pass's update: a level per active round, and the oldest round's leaf values if complete."""

    levels: list[Level]
    leaf_values: np.ndarray | None


class Penalties(NamedTuple):
    """Regularization for split scoring. The first axis of all sums is (gradient, Hessian)."""

    l1: float
    l2: float
    min_child_weight: float

    def leaf_step(self, sums: np.ndarray) -> np.ndarray:
        """Return the regularized Newton step."""
        gradient, hessian = sums
        return (np.clip(gradient, -self.l1, self.l1) - gradient) / (
            hessian + self.l2 + 1e-12
        )

    def quality(self, sums: np.ndarray) -> np.ndarray:
        """Return the gain from applying the Newton step to a leaf."""
        return self.leaf_step(sums) ** 2 * (sums[1] + self.l2)

    def split_quality(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the children's combined gain, or 0 if either is below the minimum child weight."""
        is_valid = np.minimum(left[1], right[1]) >= max(self.min_child_weight, 1e-6)
        return (self.quality(left) + self.quality(right)) * is_valid


class TrainingBlock(NamedTuple):
    """A columnar block of training rows, with their scores and node assignments per active round.

    Each row represents flows with the same class and bins, which follow the same path in every tree.
    ``held_out`` counts the row's validation flows. Each remaining flow has a sampling hash in
    ``draws``, and ``bounds`` holds the row offsets into that array.
    """

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    held_out: np.ndarray
    draws: np.ndarray
    bounds: np.ndarray
    scores: np.ndarray
    nodes: list[np.ndarray]


def to_bins(
    columns: Iterable[ArrayLike], cuts: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return one row of bin indices per feature. Bin 0 is reserved for missing values."""
    binned = [
        np.where(np.isnan(values), 0, 1 + np.searchsorted(edges, values))
        for values, edges in zip(map(np.asarray, columns), cuts, strict=True)
    ]
    return np.array(binned, np.uint8)


def _init_root_nodes(classes: int, n_rows: int) -> np.ndarray:
    return np.repeat(np.arange(classes, dtype=np.uint16)[:, None], n_rows, axis=1)


def _descend(nodes: np.ndarray, level: Level, bins: np.ndarray) -> np.ndarray:
    is_split = level.cut != NO_SPLIT
    if not is_split.any():
        return nodes
    left_children = (np.arange(len(is_split)) + is_split.cumsum() - is_split).astype(
        np.uint16
    )
    node_idx = nodes.astype(np.intp)
    n_rows = bins.shape[1]
    feature_bins = bins.take(
        (level.feature * n_rows).take(node_idx) + np.arange(n_rows)
    )
    return left_children.take(node_idx) + (feature_bins > level.cut.take(node_idx))


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def build_leaf_ranges(
    rounds: Sequence[Trees], features: int, classes: int
) -> list[np.ndarray]:
    """Return each class's leaves in 64-leaf words, padded so that no word spans multiple trees.

    Each leaf has a ``value`` and matches flows whose bins are all in the range ``[low, end)``.
    """
    leaf_dtype = np.dtype(
        [("low", "u1", (features,)), ("end", "u1", (features,)), ("value", "f4")]
    )
    leaves_by_class = [[np.zeros(0, leaf_dtype)] for _ in range(classes)]
    for levels, leaf_values in rounds:
        nodes = np.zeros(classes, leaf_dtype)
        node_classes = np.arange(classes)
        nodes["end"] = NO_SPLIT
        for feature, cut in levels:
            is_split = cut != NO_SPLIT
            nodes = nodes.repeat(1 + is_split)
            node_classes = node_classes.repeat(1 + is_split)
            right_children = (1 + is_split).cumsum()[is_split] - 1
            np.minimum.at(
                nodes["end"], (right_children - 1, feature[is_split]), cut[is_split] + 1
            )
            np.maximum.at(
                nodes["low"], (right_children, feature[is_split]), cut[is_split] + 1
            )
        nodes["value"] = leaf_values
        for class_idx, class_leaves in enumerate(leaves_by_class):
            leaves = nodes[node_classes == class_idx]
            class_leaves += [leaves, np.zeros(-len(leaves) % 64, leaf_dtype)]
    return [
        np.concatenate(class_leaves).reshape(-1, 64) for class_leaves in leaves_by_class
    ]


def _sum_leaf_values(bins: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sum the values of the matching leaves for each column of ``bins``.

    Each bin has a bitmask of the leaves whose range includes it. ANDing the masks of a flow's bins
    leaves at most one bit set per word, which avoids tree traversal. A word with no bit set indexes
    a 65th padding value of zero.
    """
    bin_ids = np.arange(bins.max() + 1, dtype=np.uint8)[:, None, None]
    lows, ends = (
        np.moveaxis(words[bound], 2, 0)[:, None].copy() for bound in ("low", "end")
    )
    leaf_masks = np.packbits((lows <= bin_ids) & (bin_ids < ends), bitorder="little")
    leaf_masks = leaf_masks.view("<u8").reshape(len(bins), len(bin_ids), len(words))
    values = np.pad(words["value"].astype(float), [(0, 0), (0, 1)])
    word_offsets = 65 * np.arange(len(words))
    sums = []
    for start in range(0, bins.shape[1], ROWS_PER_LOOKUP):
        chunk = bins[:, start : start + ROWS_PER_LOOKUP]
        match_mask = reduce(
            iand,
            (
                masks.take(feature_bins, axis=0)
                for masks, feature_bins in zip(leaf_masks, chunk)
            ),
        )
        match_mask -= 1
        sums.append(
            values.take(word_offsets + np.bitwise_count(match_mask), mode="clip").sum(
                axis=1
            )
        )
    return np.concatenate(sums)


def probabilities(bins: np.ndarray, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Return a row of class probabilities per ``bins`` column, using ``build_leaf_ranges`` output."""
    scores = np.zeros((len(leaves), bins.shape[1]))
    for class_scores, words in zip(scores, leaves):
        for start in range(0, len(words), WORDS_PER_LOOKUP):
            class_scores += _sum_leaf_values(
                bins, words[start : start + WORDS_PER_LOOKUP]
            )
    return _softmax(scores).T


def encode_binned_rows(
    columns: Iterable[ArrayLike], labels: ArrayLike, cuts: Sequence[Sequence[float]]
) -> pa.Array:
    """Encode each flow as its bin indices followed by its class index, one byte each."""
    encoded = np.vstack([to_bins(columns, cuts), np.array(labels, np.uint8)]).T
    buffers = [None, pa.py_buffer(encoded.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(encoded.shape[1]), len(encoded), buffers
    ).cast(pa.binary())


def _to_block(flows: pa.Table, classes: int) -> TrainingBlock:
    runs = pc.run_end_encode(flows["cell"].combine_chunks())
    run_offsets = np.append(0, runs.run_ends)
    encoded = np.frombuffer(b"".join(runs.values.to_pylist()), np.uint8)
    encoded = encoded.reshape(len(runs.values), -1).T.copy()
    is_held_out = np.array(flows["is_held_out"])
    held_out_offsets = np.append(0, is_held_out.cumsum())[run_offsets]
    return TrainingBlock(
        encoded[:-1],
        encoded[-1],
        np.array(flows["weight"], np.float32)[run_offsets[:-1]],
        np.diff(held_out_offsets).astype(np.int32),
        np.array(flows["draw"]).view(np.uint64)[~is_held_out],
        (run_offsets - held_out_offsets).astype(np.int32),
        np.zeros((classes, encoded.shape[1]), np.float32),
        [_init_root_nodes(classes, encoded.shape[1])],
    )


def _group_batches_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += pc.count_distinct(batch["cell"]).as_py()
        if 2 * n_rows >= ROWS_PER_BLOCK or sum(map(len, buffer)) >= FLOWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def pack(batches: Iterable[pa.RecordBatch], classes: int) -> Iterator[pa.RecordBatch]:
    """Serialize flows into one row per block for ``unpack``. Input must be sorted by ``cell``."""
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(ROWS_PER_BLOCK)
    )
    for flows in _group_batches_into_blocks(chunks):
        yield pa.record_batch(
            {"block": [pickle.dumps(tuple(_to_block(flows, classes)))]}
        )


def unpack(row: Sequence[bytes]) -> TrainingBlock:
    """Deserialize a block from a row produced by ``pack``."""
    return TrainingBlock(*pickle.loads(row[0]))


def advance(block: TrainingBlock, steps: Sequence[Step]) -> TrainingBlock:
    """Return the block with ``steps`` applied. Each step also adds root nodes for a new round."""
    for levels, leaf_values in steps:
        nodes = [
            _descend(round_nodes, level, block.bins)
            for round_nodes, level in zip(block.nodes, levels)
        ]
        scores = block.scores
        if leaf_values is not None:
            scores = scores + leaf_values.take(nodes.pop(0))
        block = block._replace(
            scores=scores, nodes=[*nodes, _init_root_nodes(*scores.shape)]
        )
    return block


def _quantize(terms: np.ndarray) -> np.ndarray:
    return np.rint(terms / _QUANTIZATION_STEP).astype(float) * _QUANTIZATION_STEP


def _compute_validation_loss(
    block: TrainingBlock, shares: np.ndarray
) -> tuple[float, float]:
    held_out_idx = np.flatnonzero(block.held_out)
    log_loss = -np.log(
        np.maximum(shares[block.labels[held_out_idx], held_out_idx], 1e-15)
    )
    weights = block.weights[held_out_idx]
    flow_counts = block.held_out[held_out_idx]
    return (_quantize(log_loss * weights) * flow_counts).sum(), (
        _quantize(weights) * flow_counts
    ).sum()


def _count_sampled_flows(
    block: TrainingBlock, multiplier: int, row_share: float
) -> np.ndarray:
    """Count each row's flows in the subsample selected by the hash multiplier."""
    is_sampled = block.draws * np.uint64(multiplier) >> 32 < int(row_share * 2**32)
    prefix_sums = np.zeros(len(is_sampled) + 1, np.int32)
    is_sampled.cumsum(dtype=np.int32, out=prefix_sums[1:])
    return np.diff(prefix_sums.take(block.bounds))


def _to_sparse(totals: np.ndarray) -> SparseSums:
    mask = totals != 0
    return mask, totals[mask]


def to_dense(sums: SparseSums) -> np.ndarray:
    """Convert sparse sums to a dense array."""
    mask, values = sums
    totals = np.zeros(mask.shape, complex)
    totals[mask] = values
    return totals


def add(left: SparseSums, right: SparseSums) -> SparseSums:
    """Merge the partial sums of two tasks."""
    mask, totals = left[0] | right[0], to_dense(left)
    totals[right[0]] += right[1]
    return mask, totals[mask]


def measure(
    blocks: Iterable[TrainingBlock],
    requests: Sequence[tuple[int, Sequence[int], int]],
    bin_count: int,
    row_share: float,
) -> Iterator[tuple[ChunkKey, SparseSums]]:
    """Yield the validation loss and weight, followed by the histogram chunks for each request.

    A request specifies an active round's node count, features and odd hash multiplier. Its histogram
    sums the gradient and Hessian per feature, node and bin, over the subsample of flows selected by
    the multiplier.
    """
    # Store the gradient and Hessian as real and imaginary parts to accumulate both in one pass.
    histograms = [
        np.zeros((len(feature_ids), n_nodes, bin_count), complex)
        for n_nodes, feature_ids, _ in requests
    ]
    loss = np.zeros(1, complex)
    for block in blocks:
        probs = _softmax(block.scores)
        loss += complex(*_compute_validation_loss(block, probs))
        gradient = probs - (np.arange(len(probs))[:, None] == block.labels)
        hessian = 2 * probs * (1 - probs)
        grad_pairs = _quantize(gradient * block.weights) + 1j * _quantize(
            hessian * block.weights
        )
        for nodes, histogram, (_, features, multiplier) in zip(
            block.nodes, histograms, requests
        ):
            node_offsets = nodes.astype(np.intp) * bin_count
            sampled_pairs = (
                grad_pairs
                * _count_sampled_flows(block, multiplier, row_share).astype(complex)
            ).ravel()
            for feature, totals in zip(features, histogram):
                flat_idx = node_offsets + block.bins[feature].astype(np.intp)
                np.add.at(totals.ravel(), flat_idx.ravel(), sampled_pairs)
    yield LOSS_KEY, _to_sparse(loss)
    for round_idx, histogram in enumerate(histograms):
        for start in range(0, histogram.shape[1], NODES_PER_CHUNK):
            yield (round_idx, start), _to_sparse(
                histogram[:, start : start + NODES_PER_CHUNK]
            )


def condense(
    named: tuple[ChunkKey, SparseSums], penalties: Penalties
) -> tuple[ChunkKey, np.ndarray]:
    """Reduce a fully aggregated histogram chunk to the two children of each node's best split.

    Each child holds its gradient sum, its Hessian sum and the split's flattened (feature, bin) index.
    """
    key, totals = named[0], to_dense(named[1])
    sums = np.stack([totals.real, totals.imag])
    if key == LOSS_KEY:
        return key, sums.ravel()
    # Axes: (gradient or Hessian, node, candidate split).
    left = sums.cumsum(axis=3).transpose(0, 2, 1, 3).reshape(2, totals.shape[1], -1)
    right = left[:, :, -1:] - left
    best_split_idx = penalties.split_quality(left, right).argmax(axis=1)
    child_stats = [
        [*child[:, np.arange(len(best_split_idx)), best_split_idx], best_split_idx]
        for child in (left, right)
    ]
    return key, np.array(child_stats).transpose(2, 0, 1)
