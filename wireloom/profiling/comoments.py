"""Per-partition pairwise second moments, computed with matrix products within each task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

COMOMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["i", "j"], pa.int64())
    | dict.fromkeys(["n", "mean_i", "mean_j", "ii", "jj", "ij"], pa.float64())
)


def _group_by_missing_pattern(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Group the batch's rows by missing-value pattern. Real data has few distinct patterns."""
    rows = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    patterns = np.packbits(np.isnan(rows), axis=1)
    order = np.lexsort(patterns.T)
    boundaries = np.flatnonzero(np.diff(patterns[order], axis=0).any(axis=1))
    return (group for group in np.split(rows[order], boundaries + 1) if len(group))


def partition_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield pairwise-complete counts, means and co-moments for each column pair ``i``, ``j``."""
    count = mean = sum_squares = sum_products = 0.0
    for batch in batches:
        for rows in _group_by_missing_pattern(batch):
            valid_mask = ~np.isnan(rows[0])
            pair_mask = np.outer(valid_mask, valid_mask)
            # Shift by the first row so that a constant column's sum of squares is exactly zero.
            origin = np.nan_to_num(rows[0])
            offsets = np.where(valid_mask, rows - rows[0], 0.0)
            mean_offset = offsets.mean(axis=0)
            offsets -= mean_offset
            gram = offsets.T @ offsets

            group_size = pair_mask * len(rows)
            delta = pair_mask * ((origin + mean_offset)[:, None] - mean)
            weight = group_size / np.maximum(count + group_size, 1)
            sum_squares = (
                sum_squares
                + pair_mask * np.diag(gram)[:, None]
                + delta * delta * count * weight
            )
            sum_products = sum_products + gram + delta * delta.T * count * weight
            mean = mean + delta * weight
            count = count + group_size
    if np.ndim(count):
        i, j = np.nonzero(count)
        matrices = (count, mean, mean.T, sum_squares, sum_squares.T, sum_products)
        yield pa.record_batch(
            [i, j, *(matrix[i, j] for matrix in matrices)], schema=COMOMENTS_SCHEMA
        )
