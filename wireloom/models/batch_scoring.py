"""Score a task's Arrow batches with a tree model, deduplicating flows with identical feature bins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Limits memory use per task without affecting the result.
FLOWS_AT_ONCE = 150_000


def _coalesce_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    buffer, n_flows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_flows += len(batch)
        if n_flows >= FLOWS_AT_ONCE:
            yield pa.concat_arrays(buffer)
            buffer, n_flows = [], 0
    if n_flows:
        yield pa.concat_arrays(buffer)


def score_batches(
    batches: Iterable[pa.ListArray],
    bin_features: Callable[[np.ndarray], np.ndarray],
    predict_proba: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.ListArray]:
    """Yield batches of class probabilities, one list per feature vector, in input order.

    ``bin_features`` takes and returns one row per feature. ``predict_proba`` takes the distinct
    columns of the binned matrix and returns a row of probabilities for each.
    """
    for batch in _coalesce_batches(batches):
        values = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        bins = bin_features(values.T)
        dedup_keys = np.frombuffer(bins.T.tobytes(), f"V{len(bins) * bins.itemsize}")
        _, unique_idx, inverse_idx = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        probs = predict_proba(bins.take(unique_idx, axis=1)).take(inverse_idx, axis=0)
        offsets = np.arange(0, probs.size + 1, probs.shape[1])
        yield pa.ListArray.from_arrays(offsets, probs.ravel())
