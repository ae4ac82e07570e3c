"""Connected components of a graph with integer node IDs, using only joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.llm.storage import store
from wireloom.operators.joins import lookup_join
from wireloom.runtime import collect_scalar

# Limits the work per task. Does not affect the result.
TILE_SIDE = 1000
# Number of smaller buckets tracked per node, to avoid generating their pairs again.
MAX_TRACKED_BUCKETS = 3


def with_component(
    df: DataFrame, node: str, components_df: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Set ``output_col`` to the component ID of the node in column ``node``."""
    lookup_df = components_df.select(
        F.col("node").alias(node), F.col("component").alias("_found")
    )
    joined_df = lookup_join(df, lookup_df, [node], "left")
    columns = dict.fromkeys([*df.columns, output_col])
    return joined_df.withColumn(output_col, F.coalesce("_found", node)).select(*columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Flatten a forest by pointer doubling."""
    while True:
        grandparents_df = store(with_component(parents, "component", parents, "above"))
        parents = grandparents_df.selectExpr("node", "above AS component")
        if grandparents_df.filter("above != component").isEmpty():
            return parents


def connected_components(
    edges_df: DataFrame, initial_df: DataFrame | None = None
) -> DataFrame:
    """Compute connected components from edges with ``src`` and ``dst`` columns.

    Maps each ``node`` to its ``component``, the smallest node ID connected to it. Nodes that map to
    themselves are omitted. ``initial_df`` is a previous result to update with the new edges. Each
    iteration hooks every node to its smallest neighbour and contracts the resulting trees, so the
    number of iterations is logarithmic even for a long chain.
    """
    edges_df = edges_df.select("src", "dst")
    components_df = merged_df = initial_df
    while True:
        if merged_df is not None:
            edges_df = with_component(edges_df, "src", merged_df, "src")
            edges_df = with_component(edges_df, "dst", merged_df, "dst")
        oriented_df = edges_df.selectExpr(
            "greatest(src, dst) AS src", "least(src, dst) AS dst"
        )
        edges_df = store(oriented_df.filter("src != dst").distinct())
        parents = edges_df.groupBy(F.col("src").alias("node")).agg(
            F.min("dst").alias("component")
        )
        if edges_df.isEmpty():
            return parents.limit(0) if components_df is None else components_df
        merged_df = _compress_paths(store(parents))
        if components_df is None:
            components_df = merged_df
        else:
            components_df = store(
                with_component(components_df, "component", merged_df).unionByName(
                    merged_df
                )
            )


def find_unresolved_members(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the rows of each ``bucket`` whose ``node`` values still span multiple components.

    Adds ``component`` and ``is_outsider``, which flags nodes outside the bucket's largest
    component. Any pair that could merge two components includes such a node. ``n_members`` and
    ``n_outsiders`` are the bucket's total and flagged row counts.
    """
    labelled_df = with_component(members_df, "node", components_df)
    bucket_stats_df = (
        labelled_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.expr("sum(count) AS n_members"),
            F.expr("sum(count) - max(count) AS n_outsiders"),
        )
        .filter("n_outsiders > 0")
    )
    unresolved_df = lookup_join(labelled_df, store(bucket_stats_df), ["bucket"])
    is_outsider = F.col("component") != F.col("largest")
    return store(unresolved_df.withColumn("is_outsider", is_outsider).drop("largest"))


def generate_candidate_pairs(
    unresolved_df: DataFrame,
    pair_filter: Callable[[Column, Column], Column] | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Generate cross-component pairs (``src`` < ``dst``) from ``find_unresolved_members`` output.

    Within each ``bucket``, the cross product of outsiders (nodes outside the largest component) and
    members is split into tiles of about ``TILE_SIDE`` squared pairs, keyed by ``tile_row`` and
    ``tile_column``. This spreads a large bucket across many tasks.

    ``pair_filter`` prunes pairs within each tile using the two nodes' ``sketch`` values. If a
    bucket has more than ``probes`` members, its outsiders are paired with a sample of about that
    size, and the caller must process the bucket again.

    Pairs known to share a smaller bucket are skipped. The smallest bucket that two nodes share
    always emits the pair.
    """
    sample_size = F.least("n_members", F.lit(probes).cast("bigint"))
    node_window = Window.partitionBy("node").orderBy("n_members", "bucket")
    smaller_buckets = F.collect_list("bucket").over(
        node_window.rowsBetween(-MAX_TRACKED_BUCKETS, -1)
    )
    unresolved_df = unresolved_df.withColumns(
        {"n_met": sample_size, "smaller": smaller_buckets}
    )

    def assign_tile(count_col: str) -> str:
        return f"pmod(xxhash64(node), ceil({count_col} / {TILE_SIDE}))"

    def explode_tiles(count_col: str) -> str:
        return f"explode(sequence(0, ceil({count_col} / {TILE_SIDE}) - 1))"

    outsiders_df = unresolved_df.filter("is_outsider")
    tile_keys = ["bucket", "tile_row", "tile_column"]
    n_partitions = (
        1 + collect_scalar(outsiders_df, "coalesce(sum(n_met), 0)") // TILE_SIDE**2
    )
    left_df = outsiders_df.selectExpr(
        "bucket",
        f"{assign_tile('n_outsiders')} AS tile_row",
        f"{explode_tiles('n_met')} AS tile_column",
        "node AS outsider",
        "component AS own",
        "smaller AS own_smaller",
        *(["sketch AS own_sketch"] if pair_filter else []),
    )
    right_df = unresolved_df.filter(
        "pmod(xxhash64(bucket, node), n_members) < n_met"
    ).selectExpr(
        "*",
        f"{explode_tiles('n_outsiders')} AS tile_row",
        f"{assign_tile('n_met')} AS tile_column",
    )
    return (
        left_df.repartition(n_partitions, *tile_keys)
        .join(right_df.repartition(n_partitions, *tile_keys).hint("merge"), tile_keys)
        .filter("own != component AND (outsider < node OR NOT is_outsider)")
        .filter("NOT arrays_overlap(own_smaller, smaller)")
        .filter(
            pair_filter(F.col("own_sketch"), F.col("sketch"))
            if pair_filter
            else F.lit(True)
        )
        .selectExpr(
            *tile_keys,
            "least(outsider, node) AS src",
            "greatest(outsider, node) AS dst",
        )
    )
