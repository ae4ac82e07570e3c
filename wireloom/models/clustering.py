"""Unsupervised clustering of flows by behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.models.splits import SEED
from wireloom.profiling.components import standardize


def cluster_flows(
    flows: DataFrame, features: Sequence[str], n_clusters: int = 8, seed: int = SEED
) -> DataFrame:
    """Return each flow's k-means cluster, the cluster size and the flow's distance to the centroid."""
    points = standardize(flows, features).withColumn(
        "point", array_to_vector(F.array(*features))
    )
    if flows.isEmpty():
        assignments = points.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=1e-3, featuresCol="point"
        )
        assignments = (
            kmeans.setPredictionCol("cluster_id").fit(points).transform(points)
        )
    # Recompute the centroids because the fitted ones lag the final assignment by one iteration.
    centroids = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.array(*map(F.avg, features)).alias("centre"),
    )
    squared_diffs = (
        f"pow(`{name}` - centre[{axis}], 2)" for axis, name in enumerate(features)
    )
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "flow_id",
        "cluster_id",
        "cluster_size",
        f"sqrt({' + '.join(squared_diffs)}) AS distance",
    )
