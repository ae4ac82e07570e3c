"""Multi-class gradient-boosted trees with early stopping, which MLlib does not offer.

Rows stay on the executors. Each pass aggregates their gradients into histograms, whose size depends
only on the settings, to find the best split for each node (Chen and Guestrin, 2016). Histograms
are shuffled by node, and only the best splits are collected to the driver.

Boosting rounds are pipelined: each pass starts one round, adds a level to the active rounds and
completes the oldest. This takes one pass per round instead of one per level of every tree. Leaf
values are always computed from the scores of all earlier rounds.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.features import numeric_feature
from wireloom.models import batch_scoring
from wireloom.models import boosting_blocks as blocks
from wireloom.models.base import (
    Classifier,
    ModelCard,
    TrainingSet,
    Weighting,
    normalize_importances,
)
from wireloom.models.batch_scoring import score_batches
from wireloom.models.boosting_blocks import (
    NO_SPLIT,
    Level,
    Penalties,
    ChunkKey,
    Step,
    Trees,
    build_leaf_ranges,
    probabilities,
    to_bins,
    encode_binned_rows,
)
from wireloom.models.splits import SEED
from wireloom.operators.flows import unpivot_features
from wireloom.operators.quantiles import rank_values
from wireloom.runtime import (
    get_parallelism,
    get_checkpoint_dir,
    register_pickle_by_value,
)
from wireloom.sources.exports import read_json, write_json

register_pickle_by_value(batch_scoring.__name__)
register_pickle_by_value(blocks.__name__)
log = logging.getLogger(__name__)

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000
_TASKS_PER_SALT, _TASKS_PER_REDUCER = 32, 4
_STEPS_PER_CACHE, _CACHES_PER_CHECKPOINT = 4, 10


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """A fitted boosting model: per-feature bin edges and the trees of each retained round."""

    kind = "boosted_trees"
    card: ModelCard
    cuts: list[list[float]]
    rounds: list[Trees]

    def with_probabilities(self, flows: DataFrame) -> DataFrame:
        leaves = build_leaf_ranges(self.rounds, len(self.cuts), len(self.card.classes))
        bin_features = partial(to_bins, cuts=self.cuts)
        predict_proba = partial(probabilities, leaves=leaves)

        @F.arrow_udf("array<double>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return score_batches(batches, bin_features, predict_proba)

        feature_array = F.array(*map(numeric_feature, self.card.features))
        return flows.withColumn("probabilities", score(feature_array))

    def save(self, spark: SparkSession, path: str) -> None:
        rounds = [
            {
                "levels": [np.array(level).tolist() for level in levels],
                "leaves": leaves.tolist(),
            }
            for levels, leaves in self.rounds
        ]
        write_json(spark, {"cuts": self.cuts, "rounds": rounds}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, card: ModelCard) -> BoostedTrees:
        record = read_json(spark, path)
        rounds = [
            Trees(
                [
                    Level(np.array(feature), np.array(cut, np.uint8))
                    for feature, cut in r["levels"]
                ],
                np.array(r["leaves"], np.float32),
            )
            for r in record["rounds"]
        ]
        return cls(card, record["cuts"], rounds)


class _TrainingState:
    """Manage the training blocks stored on the executors.

    Blocks are cached every few steps and checkpointed every few caches, which bounds recomputation
    after an executor failure. An RDD is used because blocks are NumPy arrays that change each pass.
    """

    def __init__(self, initial: RDD, penalties: Penalties):
        self._cached = [initial.persist(StorageLevel.MEMORY_AND_DISK)]
        self._steps: list[Step] = []
        self._generation = 0
        self._penalties = penalties

    def apply(self, step: Step) -> None:
        self._steps = [*self._steps, step]
        if len(self._steps) == _STEPS_PER_CACHE:
            self._cached.append(self._current().persist(StorageLevel.MEMORY_AND_DISK))
            self._steps = []
            self._generation += 1
            if self._generation % _CACHES_PER_CHECKPOINT == 0:
                self._cached[-1].checkpoint()

    def total(self, aggregate_partition: partial) -> dict[ChunkKey, np.ndarray]:
        sums = self._current().mapPartitions(aggregate_partition)
        if (n_partitions := sums.getNumPartitions()) > 1:
            sums = sums.reduceByKey(
                blocks.add, math.ceil(n_partitions / _TASKS_PER_REDUCER)
            )
        result = sums.map(
            partial(blocks.condense, penalties=self._penalties)
        ).collectAsMap()
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return result

    def close(self) -> None:
        for rdd in self._cached:
            rdd.unpersist()

    def _current(self) -> RDD:
        return self._cached[-1].map(partial(blocks.advance, steps=self._steps))


@dataclass
class _GrowingRound:
    """An active boosting round, with ``width`` frontier nodes to split on one of ``features``.

    The odd hash ``multiplier`` determines the subsample of flows used by all levels of the round.
    """

    features: np.ndarray
    multiplier: int
    width: int
    gains: np.ndarray
    levels: list[Level] = field(default_factory=list)
    leaf_values: np.ndarray | None = None


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. Training stops after ``patience`` rounds without a lower validation loss."""

    max_rounds: int
    rate: float
    max_depth: int
    min_child_weight: float
    min_gain: float
    row_share: float
    feature_share: float
    l1: float
    l2: float
    patience: int
    weighting: Weighting = None
    held_out_share: float = 0.1
    max_bins: int = 128
    seed: int = SEED

    def fit(self, flows: DataFrame, features: Sequence[str]) -> BoostedTrees:
        """Fit on the labelled flows, keeping the rounds up to the best validation loss."""
        start_time = time.perf_counter()
        training = TrainingSet.of(flows, features, self.weighting)
        if self.max_bins > NO_SPLIT or len(training.classes) << self.max_depth > 2**16:
            raise ValueError("A round can have at most 255 bins and 65,536 leaves.")
        cuts = self._bin_edges(training)
        with closing(
            _TrainingState(self._blocks(training, cuts), self._penalties)
        ) as state:
            rounds = self._boost(state, len(features), len(training.classes))
        card = ModelCard(
            training.features,
            training.classes,
            asdict(self),
            normalize_importances(features, sum(r.gains for r in rounds)),
            training.size,
            time.perf_counter() - start_time,
            rounds_used=len(rounds),
        )
        log.info("Fitted %d boosting rounds in %.1f s", len(rounds), card.fit_seconds)
        trees = [Trees(r.levels, r.leaf_values) for r in rounds]
        return BoostedTrees(card, cuts, trees)

    def _bin_edges(self, training: TrainingSet) -> list[list[float]]:
        """Compute exact, evenly spaced quantiles of each feature, starting at its minimum."""
        n_quantiles = self.max_bins - 2
        quantiles_before, quantiles_upto = (
            f"({n} * {n_quantiles} + n_total - 1) DIV n_total"
            for n in ("n_before", "n_upto")
        )
        ranked = rank_values(
            unpivot_features(training.rows, training.features), ["feature"]
        )
        edges = sorted(
            ranked.filter(f"{quantiles_before} < {quantiles_upto}")
            .select("feature", "value")
            .collect()
        )
        return [
            [value for feature, value in edges if feature == name]
            for name in training.features
        ]

    def _blocks(self, training: TrainingSet, cuts: list[list[float]]) -> RDD:
        """Bin the flows and pack them into blocks, grouping flows with the same bins and class.

        Each flow keeps its own hash for per-round subsampling. The hash also salts the partition
        key, spreading identical flows over more partitions as the dataset grows.
        """
        spark = training.rows.sparkSession
        n_classes = len(training.classes)
        get_checkpoint_dir(spark)

        @F.arrow_udf("binary")
        def encode_rows(labels: pa.Array, *columns: pa.Array) -> pa.Array:
            return encode_binned_rows(columns, labels, cuts)

        parallelism = min(
            get_parallelism(spark), math.ceil(training.size / _MIN_ROWS_PER_TASK)
        )
        n_partitions = parallelism * math.ceil(
            training.size / (parallelism * _MAX_ROWS_PER_TASK)
        )
        salt = F.pmod("draw", F.lit(math.ceil(n_partitions / _TASKS_PER_SALT)))
        rows = training.rows.select(
            encode_rows("class_index", *training.features).alias("cell"),
            "weight",
            F.expr(
                f"xxhash64('held out:{self.seed}', flow_id) / pow(2, 64) + 0.5"
            ).alias("lot"),
            F.expr(f"xxhash64('draw:{self.seed}', flow_id)").alias("draw"),
        )
        rows = rows.withColumn("is_held_out", F.col("lot") < self.held_out_share).drop(
            "lot"
        )
        rows = rows.repartition(n_partitions, "cell", salt).sortWithinPartitions("cell")
        pack = partial(blocks.pack, classes=n_classes)
        return rows.mapInArrow(pack, "block binary").rdd.map(blocks.unpack)

    def _boost(
        self, state: _TrainingState, features: int, classes: int
    ) -> list[_GrowingRound]:
        rng = np.random.default_rng(self.seed)
        n_sampled_features = max(1, round(self.feature_share * features))
        active_rounds, completed_rounds = [], []
        best_loss, best_n_rounds = math.inf, 0
        while True:
            if len(completed_rounds) + len(active_rounds) < self.max_rounds:
                sampled_features = np.sort(
                    rng.choice(features, n_sampled_features, replace=False)
                )
                multiplier = 2 * int(rng.integers(2**63)) + 1
                active_rounds.append(
                    _GrowingRound(
                        sampled_features, multiplier, classes, np.zeros(features)
                    )
                )
            loss, histograms = self._measure(state, active_rounds)
            if completed_rounds and (loss is None or loss < best_loss):
                best_loss = loss
                best_n_rounds = len(completed_rounds)
            if (
                not active_rounds
                or len(completed_rounds) - best_n_rounds >= self.patience
            ):
                return completed_rounds[:best_n_rounds]

            levels = [
                self._deepen(*pair)
                for pair in zip(active_rounds, histograms, strict=True)
            ]
            at_max_depth = len(active_rounds[0].levels) == self.max_depth
            state.apply(
                Step(levels, active_rounds[0].leaf_values if at_max_depth else None)
            )
            if at_max_depth:
                completed_rounds.append(active_rounds.pop(0))

    def _measure(
        self, state: _TrainingState, active_rounds: list[_GrowingRound]
    ) -> tuple[float | None, list[np.ndarray]]:
        """Compute the validation loss (None without a holdout) and each round's best splits in one pass."""
        totals = state.total(
            partial(
                blocks.measure,
                requests=[(r.width, r.features, r.multiplier) for r in active_rounds],
                bin_count=self.max_bins,
                row_share=self.row_share,
            )
        )
        loss, weight = totals.pop(blocks.LOSS_KEY)
        histograms = [
            np.concatenate(
                [totals[key] for key in sorted(totals) if key[0] == round_idx]
            )
            for round_idx in range(len(active_rounds))
        ]
        return (loss / weight if weight else None), histograms

    @property
    def _penalties(self) -> Penalties:
        return Penalties(self.l1, self.l2, self.min_child_weight)

    def _deepen(self, active_round: _GrowingRound, histogram: np.ndarray) -> Level:
        """Add a level, applying each frontier node's best split if its gain exceeds ``min_gain``."""
        penalties = self._penalties
        best_split_idx = histogram[:, 0, 2].astype(int)
        left, right = histogram[:, :, :2].transpose(1, 2, 0)
        gain = penalties.split_quality(left, right) - penalties.quality(left + right)
        is_split = gain > self.min_gain

        cut = np.where(is_split, best_split_idx % self.max_bins, NO_SPLIT).astype(
            np.uint8
        )
        level = Level(active_round.features[best_split_idx // self.max_bins], cut)
        child_sums = np.stack([np.where(is_split, left, left + right), right], axis=2)
        child_mask = np.stack([np.ones_like(is_split), is_split], axis=1)
        newton_steps = penalties.leaf_step(child_sums[:, child_mask])
        active_round.leaf_values = (self.rate * newton_steps).astype(np.float32)
        active_round.width = len(active_round.leaf_values)
        active_round.levels.append(level)
        np.add.at(active_round.gains, level.feature[is_split], gain[is_split])
        return level
