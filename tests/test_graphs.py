"""Tests for connected components, link resolution and value propagation against plain Python reference results."""

import random
from collections import defaultdict

import pytest

from hexastat.operators import graphs
from hexastat.operators.graphs import (
    connected_components,
    follow_links,
    find_linked_groups,
    propagate_values,
)
from tests.support import (
    assert_rows_equal,
    get_max_partition_share,
    create_df,
    find_connected_components,
    collect_sorted_rows,
    create_string_df,
)


@pytest.mark.parametrize("batch_size", [60, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(spark, batch_size):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ] + [(5000, 5000)]
    rng.shuffle(edges)
    edges_df = create_df(
        spark, "a int, b int", [*edges, *edges[:50], (7, None)]
    ).repartition(8)
    actual = defaultdict(list)
    for node, component in connected_components(edges_df, batch_size).collect():
        actual[component].append(node)
    symmetric_edges = {*edges, *((b, a) for a, b in edges)}
    expected = find_connected_components(
        {a for a, _ in symmetric_edges}, lambda a, b: (a, b) in symmetric_edges
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_giant_component_does_not_cause_partition_skew(unaided, monkeypatch):
    edges_per_pass = []
    original_contracted = graphs._contracted

    def contraction_spy(edges_df, batch_size):
        edges_per_pass.append(edges_df.count())
        return original_contracted(edges_df, batch_size)

    monkeypatch.setattr(graphs, "_contracted", contraction_spy)
    # Eight star graphs, one per partition, each sharing half of its 2,000 leaves with the next.
    stars_df = unaided.range(0, 16_000, numPartitions=8).selectExpr(
        "-1 - id DIV 2000", "id - id DIV 2000 * 1000"
    )
    components_df = connected_components(stars_df)
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (9008,)
    ]
    assert 0 < edges_per_pass[1] < 8
    assert get_max_partition_share(components_df) < 0.16


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_string_df(spark, "a b", [])).count() == 0


def test_member_and_connector_with_same_id_are_distinct_nodes(spark):
    links_df = create_string_df(
        spark,
        "member connector",
        [("1", "2"), ("2", "1"), ("3", "1"), ("3", "9"), ("4", None), ("", "")],
    )
    assert_rows_equal(
        collect_sorted_rows(find_linked_groups(links_df)),
        [("1", "1", 1, 1), ("2", "2", 2, 2), ("3", "2", 2, 2), ("", "", 1, 1)],
    )


def test_follow_links_handles_long_chains_cycles_and_dangling_links(spark):
    chain = [(str(n), str(n - 1)) for n in range(1, 12)]
    unresolvable = [
        ("a", "b"),
        ("b", "a"),
        ("into loop", "a"),
        ("self", "self"),
        ("null", None),
        ("unknown", "?"),
    ]
    result_df = follow_links(
        create_string_df(spark, "node next", chain + unresolvable),
        create_string_df(spark, "code", [("0",), ("0",)]),
    )
    assert_rows_equal(
        collect_sorted_rows(result_df),
        [(node, "0", int(node)) for node, _ in chain]
        + [(node, None, None) for node, _ in unresolvable],
    )


def test_values_propagate_hop_by_hop_without_being_overwritten(spark):
    seed_values = {0: 10.0, 12: 30.0}
    nodes_df = create_df(
        spark,
        "node int, value double",
        [(n, seed_values.get(n)) for n in [*range(13), 20, 21, 30]],
    )
    edges_df = create_df(
        spark, "a int, b int", [(n, n + 1) for n in [*range(12), 20]] + [(0, 99)]
    )
    expected = (
        [(n, 10.0, n) for n in range(6)]
        + [(6, 20.0, 6)]
        + [(n, 30.0, 12 - n) for n in range(7, 13)]
    )
    assert_rows_equal(
        collect_sorted_rows(propagate_values(nodes_df, edges_df)),
        expected + [(n, None, None) for n in (20, 21, 30)],
    )
