"""Tests that flows with identical binned features are scored once and each gets a result."""

from functools import partial

import numpy as np
import pyarrow as pa

from wireloom.models import batch_scoring
from wireloom.models.forest_nodes import edges_below, flatten, vote


def test_deduplicates_binned_flows_across_batches(monkeypatch):
    monkeypatch.setattr(batch_scoring, "FLOWS_AT_ONCE", 200)
    features = pa.array([[n % 3 + n / 1000, 7.0] for n in range(300)])
    batches = [features[n : n + 50] for n in range(0, 350, 50)]
    scored_counts = []

    def predict_proba(bins):
        scored_counts.append(bins.shape[1])
        return bins.T / 10

    result = pa.concat_arrays(
        batch_scoring.score_batches(batches, np.uint8, predict_proba)
    )
    assert result.to_pylist() == [[n % 3 / 10, 0.7] for n in range(300)]
    assert scored_counts == [3, 3]


def test_value_equal_to_threshold_goes_left_and_traversal_stops_at_shallow_leaf():
    columns = ["tree", "node", "feature", "threshold", "left", "right", "weights"]
    rows = [
        (0, 0, 1, 5.0, 1, 4, [4.0, 4.0]),
        (0, 1, 1, 2.0, 2, 3, [4.0, 2.0]),
        (0, 2, -1, None, -1, -1, [2.0, 0.0]),
        (0, 3, -1, None, -1, -1, [2.0, 2.0]),
        (0, 4, -1, None, -1, -1, [0.0, 2.0]),
        (1, 0, -1, None, -1, -1, [0.0, 0.0]),
    ]
    arrays = flatten(
        pa.table(list(map(list, zip(*rows))), columns), features=2, classes=2
    )
    features = pa.array([[9.0, y] for y in (-1e30, 2, 2.001, 5, 5.001)])
    to_bins = partial(edges_below, edges=arrays["edges"])
    (result,) = batch_scoring.score_batches(
        [features], to_bins, partial(vote, depth=4, **arrays)
    )
    assert [probabilities[0] for probabilities in result.to_pylist()] == [
        0.75,
        0.75,
        0.5,
        0.5,
        0.25,
    ]
