"""Hyperparameter presets for every model that the jobs train."""

from __future__ import annotations

from dataclasses import replace

from wireloom.models.boosting import BoostingSettings
from wireloom.models.forest import ForestSettings

ModelSettings = ForestSettings | BoostingSettings

# Models for the behavioural experiment.
FOREST = ForestSettings(trees=200, max_depth=15, min_leaf_rows=10)
BOOSTED = BoostingSettings(
    max_rounds=500,
    rate=0.1,
    max_depth=6,
    min_child_weight=5,
    min_gain=0.5,
    row_share=0.8,
    feature_share=0.8,
    l1=0.1,
    l2=1.0,
    patience=30,
)

# Baseline models, whose inputs include the features that leak the label.
FOREST_BASELINE = ForestSettings(trees=100, max_depth=20, min_leaf_rows=5)
BOOSTED_BASELINE = BoostingSettings(
    max_rounds=1000,
    rate=0.05,
    max_depth=4,
    min_child_weight=10,
    min_gain=1.0,
    row_share=0.7,
    feature_share=0.7,
    l1=0.5,
    l2=2.0,
    patience=50,
)

# The two malicious detector candidates. The balanced one is more conservative and unweighted.
AGGRESSIVE_DETECTOR = BoostingSettings(
    max_rounds=300,
    rate=0.15,
    max_depth=8,
    min_child_weight=3,
    min_gain=0.3,
    row_share=0.8,
    feature_share=0.8,
    l1=0.05,
    l2=0.5,
    patience=20,
    weighting="boosted_weight",
)
BALANCED_DETECTOR = replace(BOOSTED, max_rounds=250, patience=20)

# For jobs that fit many models: cross-validation, stacking and retraining.
LIGHT_FOREST = ForestSettings(trees=20, max_depth=10, min_leaf_rows=5)
META_LEARNER = replace(BOOSTED, max_rounds=100, rate=0.3, max_depth=3, patience=10)

# Self-training relies on the predicted probabilities, which class weights would distort.
SELF_TRAINING = replace(LIGHT_FOREST, weighting=None)

# This forest uses each flow's distance from known malicious cases as an additional feature.
CASE_MEMORY_FOREST = replace(FOREST, trees=50, max_depth=12)
