"""Random forests, trained with MLlib and flattened into node arrays to score Arrow batches."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.features import numeric_feature
from wireloom.models import batch_scoring, forest_nodes
from wireloom.models.base import (
    Classifier,
    ModelCard,
    TrainingSet,
    Weighting,
    normalize_importances,
)
from wireloom.models.batch_scoring import score_batches
from wireloom.models.forest_bins import (
    MISSING_SENTINEL,
    compute_bin_edges,
    aggregate_binned_rows,
    restore_split_thresholds,
)
from wireloom.models.forest_nodes import edges_below, flatten, vote
from wireloom.models.splits import SEED
from wireloom.runtime import (
    beside_cached_rows,
    cached,
    run_concurrently,
    get_parallelism,
    materialize,
    new_workspace,
    scratch_scope,
    register_pickle_by_value,
    stage,
)

register_pickle_by_value(batch_scoring.__name__)
register_pickle_by_value(forest_nodes.__name__)
log = logging.getLogger(__name__)

# Up to this size, fitting the flows directly is faster than pre-aggregating them.
_MAX_UNMERGED_FLOWS = 250_000
_MIN_PARTITIONS = 20

# MLlib samples this many rows squared to find a feature's values, and aggregates only those bins.
_BIN_INDEX_CAPACITY = 512

# A task shuffles a histogram for every active node, regardless of its row count. When several
# sub-forests share the cores, each uses fewer tasks that are up to this many times larger.
_MAX_TASK_SCALE = 4

# Each running sub-forest caches its own copy of all rows, and caching node ids more than doubles
# that. These limits bound memory use per core and do not affect the fitted trees.
_MAX_GROVES_AT_ONCE = 8
_BUSY_TASKS_PER_CORE = 2
_MAX_TASKS_PER_CORE_WITH_IDS = 4

# Node table columns, selected from MLlib's Parquet format for saved forests.
_NODE_COLUMNS = (
    "nodeData.id AS node",
    "nodeData.split.featureIndex AS feature",
    "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    "nodeData.leftChild AS left",
    "nodeData.rightChild AS right",
    "nodeData.impurityStats AS weights",
)


def _feature_array(features: Sequence[str]) -> Column:
    return F.array(
        *(
            F.coalesce(numeric_feature(name), F.lit(MISSING_SENTINEL))
            for name in features
        )
    )


def _sort_by_feature_magnitude(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sort within partitions so that flows with similar feature magnitudes are adjacent.

    Such flows follow the same paths through the trees, which improves CPU cache locality.
    """
    magnitudes = (F.rint(2 * F.log1p(numeric_feature(name))) for name in features)
    hashed_df = flows.withColumn("_shape", F.xxhash64(*magnitudes))
    return hashed_df.sortWithinPartitions("_shape", *features, "flow_id").drop("_shape")


def _partition_by_bins(
    df: DataFrame, features: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort by progressively finer bin ranges, so each task visits few nodes."""

    def hash_bin_ranges(width: int) -> Column:
        return F.xxhash64(*(F.floor(F.col(name) / width) for name in features))

    sort_keys = [
        *map(hash_bin_ranges, (32, 16, 8, 4)),
        *features,
        "class_index",
        "part",
    ]
    return df.repartition(num_partitions, hash_bin_ranges(8)).sortWithinPartitions(
        *sort_keys
    )


@dataclass(frozen=True)
class Forest(Classifier):
    """A random forest stored as a ``nodes`` table, bounded in size by tree count and depth."""

    kind = "random_forest"
    card: ModelCard
    nodes: DataFrame

    @cached_property
    def _arrays(self) -> Broadcast:
        arrays = flatten(
            self.nodes.toArrow(), len(self.card.features), len(self.card.classes)
        )
        return self.nodes.sparkSession.sparkContext.broadcast(arrays)

    def with_probabilities(self, flows: DataFrame) -> DataFrame:
        arrays = self._arrays
        depth = self.card.settings["max_depth"]

        @F.arrow_udf("array<double>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            to_bins = partial(edges_below, edges=arrays.value["edges"])
            return score_batches(
                batches, to_bins, partial(vote, depth=depth, **arrays.value)
            )

        return flows.withColumn(
            "probabilities", score(_feature_array(self.card.features))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.nodes.write.parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str, card: ModelCard) -> Forest:
        return cls(card, spark.read.parquet(f"{path}/nodes"))


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A node needs at least twice ``min_leaf_rows`` to split, and considers sqrt(n) of the n features.

    Trees are trained in sub-forests (groves) of ``trees_per_grove``, each on all rows. That setting
    and ``rows_per_task`` determine MLlib's random sampling, so the forest is reproducible on any
    cluster. Only as many sub-forests run concurrently as are needed to keep the cores busy.

    For large tables, flows with the same class and bins are aggregated. Their weight is spread over
    as many rows as a node needs to split, and at least ``_MIN_PARTITIONS``. Bootstrap samples are
    drawn from those rows.
    """

    trees: int
    max_depth: int
    min_leaf_rows: int
    weighting: Weighting = "balanced_weight"
    max_bins: int = 64
    trees_per_grove: int = 25
    rows_per_task: int = 250_000
    seed: int = SEED

    def fit(self, flows: DataFrame, features: Sequence[str]) -> Forest:
        """Fit on all labelled flows."""
        start_time = time.perf_counter()
        training = TrainingSet.of(flows, features, self.weighting)
        if training.size > _MAX_UNMERGED_FLOWS:
            nodes, gains = self._fit_merged(training)
        else:
            num_partitions = math.ceil(training.size / self.rows_per_task)
            partitioned_df = _sort_by_feature_magnitude(
                training.rows.repartition(num_partitions, "flow_id"), features
            )
            nodes, gains = self._fit_groves(
                training, partitioned_df, training.size, num_partitions
            )
        card = ModelCard(
            training.features,
            training.classes,
            asdict(self),
            normalize_importances(features, gains),
            training.size,
            time.perf_counter() - start_time,
        )
        log.info("Fitted a forest of %d trees in %.1f s", self.trees, card.fit_seconds)
        return Forest(card, nodes)

    def _fit_merged(self, training: TrainingSet) -> tuple[DataFrame, np.ndarray]:
        """Bin and aggregate all flows, then run ``_fit_groves`` on the weighted rows."""
        edges = compute_bin_edges(training, self.max_bins, self.seed)
        task_scale = min(_MAX_TASK_SCALE, math.ceil(self.trees / self.trees_per_grove))
        with scratch_scope(training.rows.sparkSession):
            aggregated_df = stage(
                aggregate_binned_rows(
                    training, edges, max(_MIN_PARTITIONS, 2 * self.min_leaf_rows)
                )
            )
            size = aggregated_df.count()
            num_partitions = math.ceil(size / (task_scale * self.rows_per_task))
            partitioned_df = _partition_by_bins(
                aggregated_df, training.features, num_partitions
            )
            binned_settings = replace(
                self, max_bins=self.max_bins + _BIN_INDEX_CAPACITY
            )
            nodes, gains = binned_settings._fit_groves(
                training, partitioned_df, size, num_partitions
            )
        return restore_split_thresholds(nodes, edges), gains

    def _fit_groves(
        self, training: TrainingSet, df: DataFrame, size: int, num_partitions: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Fit all trees on ``size`` partitioned rows and return stored nodes and feature gains."""
        spark = df.sparkSession
        offsets = range(0, self.trees, self.trees_per_grove)
        concurrency = min(
            _MAX_GROVES_AT_ONCE,
            math.ceil(_BUSY_TASKS_PER_CORE * get_parallelism(spark) / num_partitions),
        )
        rows_per_core = min(concurrency, len(offsets)) * size / get_parallelism(spark)
        cache_ids = rows_per_core <= _MAX_TASKS_PER_CORE_WITH_IDS * self.rows_per_task
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(training.classes))}
        }
        train_df = df.select(
            array_to_vector(_feature_array(training.features)).alias("features"),
            F.col("class_index").cast("double").alias("label", metadata=label_metadata),
            "weight",
        )
        model_dir = new_workspace(spark, "forest")
        # With a shared cache, every sub-forest would run on the few executors that hold it.
        storage_context = (
            nullcontext(materialize(train_df)) if len(offsets) > 1 else cached(train_df)
        )
        with storage_context as train_df, beside_cached_rows(spark):
            fit_subforest = partial(
                self._fit_grove, train_df, len(training.features), cache_ids
            )
            jobs = [
                partial(fit_subforest, offset, f"{model_dir}/{offset}")
                for offset in offsets
            ]
            nodes, gains = zip(
                *run_concurrently(spark, *jobs, at_once=concurrency), strict=True
            )
        return reduce(DataFrame.union, nodes), sum(gains)

    def _fit_grove(
        self,
        train_df: DataFrame,
        num_features: int,
        cache_ids: bool,
        tree_offset: int,
        path: str,
    ) -> tuple[DataFrame, np.ndarray]:
        """Fit the sub-forest at ``tree_offset`` and return its stored nodes and feature gains."""
        num_trees = min(self.trees_per_grove, self.trees - tree_offset)
        # MLlib adds the partition index to the seed, so sub-forests need widely spaced seeds.
        subforest = RandomForestClassifier(
            weightCol="weight",
            numTrees=num_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(math.isqrt(num_features)),
            maxBins=self.max_bins,
            cacheNodeIds=cache_ids,
            seed=self.seed + tree_offset * 2**32,
        ).fit(train_df)
        subforest.save(path)
        model_df = train_df.sparkSession.read.parquet(f"{path}/data")
        nodes = model_df.selectExpr(f"treeID + {tree_offset} AS tree", *_NODE_COLUMNS)
        return nodes, subforest.featureImportances.toArray() * num_trees
