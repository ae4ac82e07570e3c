"""Cluster hosts and trace infections over the graph of malicious sessions.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.labels import MALICIOUS
from wireloom.functions.numeric import is_finite
from wireloom.functions.times import epoch_seconds
from wireloom.operators import graph_steps
from wireloom.operators.joins import lookup_join
from wireloom.runtime import (
    get_parallelism,
    new_workspace,
    collect_scalar,
    register_pickle_by_value,
    stage,
)
from wireloom.sources.tables import Table

register_pickle_by_value(graph_steps.__name__)


def _task_count(edges: DataFrame, num_edges: int) -> int:
    """Return a task count that uses every core and fits each task's edges in one chunk."""
    return max(
        get_parallelism(edges.sparkSession),
        1 + 2 * num_edges // graph_steps.EDGES_AT_ONCE,
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each host in ``column`` with its leader, if it has one."""
    lookup = leaders.selectExpr(f"ip AS {column}", "leader AS _next")
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``ip`` in the ``src`` and ``dst`` columns to the ``leader`` of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every host merges into the
    locally connected host with the lowest hash. The graph shrinks by a constant factor per
    iteration, so even a long chain needs only O(log n) iterations.
    """
    edges = stage(links.select("src", "dst").distinct())
    leader_maps = []
    while (num_edges := edges.count()) or not leader_maps:
        priorities = {
            f"{e}_priority": F.xxhash64(F.lit(len(leader_maps)), e)
            for e in ("src", "dst")
        }
        leaders = stage(
            edges.repartition(_task_count(edges, num_edges), "src")
            .withColumns(priorities)
            .mapInArrow(
                graph_steps.propose_leaders, "ip string, leader string, priority bigint"
            )
            .groupBy("ip")
            .agg(F.expr("min(struct(priority, leader)).leader AS leader"))
        )
        leader_maps.append(leaders)
        merged = _replace_with_leaders(
            _replace_with_leaders(edges, "src", leaders), "dst", leaders
        )
        edges = stage(merged.filter("src != dst").distinct())

    components = leader_maps.pop()
    for leaders in reversed(leader_maps):
        components = stage(_replace_with_leaders(leaders, "leader", components))
    return components


def cluster_hosts(labelled_sessions: DataFrame, trusted_hosts: DataFrame) -> DataFrame:
    """Cluster untrusted hosts connected directly or transitively by malicious sessions."""
    edges = (
        labelled_sessions.filter(F.col("label") == MALICIOUS)
        .groupBy(F.col("src_ip").alias("src"), F.col("dst_ip").alias("dst"))
        .agg(F.count("*").alias("sessions"))
    )
    for endpoint in ("src", "dst"):
        trusted = trusted_hosts.selectExpr(f"ip AS {endpoint}").distinct()
        edges = lookup_join(edges, trusted, [endpoint], "left_anti")
    edges = stage(edges)

    outbound = edges.groupBy(F.col("src").alias("ip")).agg(
        F.sum("sessions").alias("sessions")
    )
    members = connected_components(edges)
    clusters = (
        members.join(outbound, "ip", "left")
        .groupBy("leader")
        .agg(
            F.min("ip").alias("cluster_id"),
            F.count("*").alias("cluster_hosts"),
            F.sum("sessions").alias("cluster_sessions"),
        )
    )
    return lookup_join(members, clusters, ["leader"]).drop("leader")


def compute_earliest_exposure(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate ``seeds`` (``ip``, ``exposed_at``) forward in time along ``edges``.

    The edges (``src``, ``dst``, ``time``) are range-partitioned by time and staged up front, and
    a task follows any number of hops within its partition. Each iteration starts only from the
    hosts updated by the previous one and finalises at least one more partition. This bounds the
    iterations at the partition count plus one, regardless of path length. Only hops with equal
    timestamps that cross a partition boundary can exceed that bound.
    """
    edges = stage(edges)
    partitioned = edges.repartitionByRange(
        _task_count(edges, edges.count()), "time", "src"
    )
    edges = stage(partitioned.sortWithinPartitions("time"))
    exposures = Table(
        seeds.sparkSession, new_workspace(seeds.sparkSession, "exposures")
    )
    earliest = F.min("exposed_at").alias("exposed_at")

    frontier = exposures.append(seeds.groupBy("ip").agg(earliest))
    while (start_time := collect_scalar(frontier, "min(exposed_at)")) is not None:
        sources = frontier.selectExpr("ip AS src", "exposed_at AS since")
        candidate_edges = lookup_join(
            edges.filter(F.col("time") >= start_time), sources, ["src"], "left"
        )
        reached = candidate_edges.mapInArrow(
            graph_steps.advance_exposure, frontier.schema
        )
        known = exposures.read().selectExpr("ip AS known_ip", "exposed_at AS since")
        is_known = F.expr("ip = known_ip AND since <= exposed_at")
        frontier = exposures.append(
            reached.groupBy("ip").agg(earliest).join(known, is_known, "anti")
        )
    return exposures.read().groupBy("ip").agg(earliest)


def trace_infection(labelled_sessions: DataFrame, findings: DataFrame) -> DataFrame:
    """Trace malicious sessions from critical findings to each exposed host's earliest exposure."""
    seeds = stage(
        findings.filter("severity = 'critical' AND detected_at IS NOT NULL")
        .groupBy(F.col("src_ip").alias("ip"))
        .agg(F.min(epoch_seconds("detected_at")).alias("exposed_at"))
    )
    edges = (
        labelled_sessions.filter(
            (F.col("label") == MALICIOUS) & is_finite("start_time")
        )
        .selectExpr("src_ip AS src", "dst_ip AS dst", "start_time AS time")
        .distinct()
    )
    flagged = seeds.selectExpr("ip", "true AS flagged")
    return (
        compute_earliest_exposure(edges, seeds)
        .join(flagged, "ip", "left")
        .fillna(False)
    )
