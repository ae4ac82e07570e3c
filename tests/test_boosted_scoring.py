"""Tests that leaf lookup in boosted trees gives the same result as tree traversal."""

import numpy as np
import pytest

from wireloom.models import boosting_blocks as blocks


@pytest.mark.parametrize("depth", [1, 6, 8])
def test_leaf_lookup_matches_tree_traversal(depth, monkeypatch):
    rng, num_classes = np.random.default_rng(depth), 3
    bins = rng.integers(blocks.NO_SPLIT, size=(4, 700), dtype=np.uint8)
    rounds, scores = [], np.zeros((num_classes, 700))
    for _ in range(70):
        levels = []
        num_nodes = num_classes
        nodes = blocks._init_root_nodes(num_classes, 700)
        for _ in range(depth):
            thresholds = rng.integers(blocks.NO_SPLIT, size=num_nodes, dtype=np.uint8)
            thresholds[rng.random(num_nodes) < 0.1] = blocks.NO_SPLIT
            levels.append(
                blocks.Level(rng.integers(len(bins), size=num_nodes), thresholds)
            )
            nodes = blocks._descend(nodes, levels[-1], bins)
            num_nodes += (thresholds != blocks.NO_SPLIT).sum()
        rounds.append(
            blocks.Trees(levels, rng.normal(0, 0.1, num_nodes).astype(np.float32))
        )
        scores += rounds[-1].leaf_values[nodes]

    monkeypatch.setattr(blocks, "_descend", None)
    actual = blocks.probabilities(
        bins, blocks.build_leaf_ranges(rounds, len(bins), num_classes)
    )
    np.testing.assert_allclose(actual, blocks._softmax(scores).T, rtol=1e-12)
