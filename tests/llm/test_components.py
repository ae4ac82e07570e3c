"""Tests for connected components against a label propagation reference implementation."""

import random
from collections import Counter
from itertools import combinations, pairwise

from tests.llm.corpus import reference_components
from wireloom.llm.components import (
    connected_components,
    generate_candidate_pairs,
    find_unresolved_members,
)
from wireloom.runtime import create_local_dataframe


def create_edges_df(spark, edges):
    return create_local_dataframe(spark, edges, "src bigint, dst bigint")


def test_matches_reference_for_chains_stars_and_incremental_edges(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1060), 60)
    edges = [
        *pairwise(range(100)),
        *pairwise(shuffled_nodes),
        *((500, n) for n in range(400, 480)),
    ]
    edges += [(7, 7), (900, 900), (None, 3), *edges[:20]]
    new_edges = [(99, 1030), (700, 701)]

    initial_components_df = connected_components(create_edges_df(spark, edges))
    actual = dict(
        connected_components(
            create_edges_df(spark, new_edges), initial_components_df
        ).collect()
    )

    valid_edges = [edge for edge in edges + new_edges if None not in edge]
    expected = reference_components(
        {node for edge in valid_edges for node in edge}, valid_edges
    )
    assert actual == {node: label for node, label in expected.items() if node != label}


def test_empty_edges_return_no_rows(spark):
    assert connected_components(create_edges_df(spark, [])).collect() == []


def test_large_bucket_emits_each_unresolved_pair_once_in_bounded_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr("wireloom.llm.components.TILE_SIDE", 20)
    component_by_node = {node: 0 for node in range(1, 100)} | {101: 100}
    buckets = [(1, node) for node in range(130)] + [(2, node) for node in range(50)]
    members_df = create_local_dataframe(spark, buckets, "bucket bigint, node bigint")
    components_df = create_local_dataframe(
        spark, component_by_node.items(), "node bigint, component bigint"
    )
    candidate_pairs = generate_candidate_pairs(
        find_unresolved_members(members_df, components_df)
    ).collect()

    expected_pairs = [
        (a, b)
        for a, b in combinations(range(130), 2)
        if component_by_node.get(a, a) != component_by_node.get(b, b)
    ]
    assert sorted((row.src, row.dst) for row in candidate_pairs) == expected_pairs
    pairs_per_tile = Counter(
        (row.bucket, row.tile_row, row.tile_column) for row in candidate_pairs
    )
    assert max(pairs_per_tile.values()) <= 2 * 20**2 < len(expected_pairs) / 4
