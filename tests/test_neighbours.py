"""Tests for nearest-neighbour and fixed-radius searches, validated against brute force."""

import math
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hexastat.functions.sphere import to_cartesian
from hexastat.kernels.kdtree import KdTree
from hexastat.kernels.ranges import Bundles, count_in_range
from hexastat.operators import neighbours
from hexastat.operators.grid import join_within_boxes
from hexastat.operators.neighbours import with_nearest, with_nearest_others
from hexastat.operators.proximity import (
    cluster_by_distance,
    count_within_radius,
    aggregate_tile_matches,
)
from hexastat.operators.tiles import GLOBE, Space, Tiling
from hexastat.sales.neighbourhood import nearby_prices, with_verdict
from hexastat.storage.scratch import materialize
from tests.support import (
    assert_rows_equal,
    create_df,
    find_connected_components,
    get_physical_plan,
    collect_sorted_rows,
)

POINTS_SCHEMA = "id string, year int, x double, y double"
PLANE = Space(["x", "y"], by=["year"])


def generate_edge_case_points(seed):
    """Generate a dense cluster, a grid with distance ties, duplicate coordinates, outliers, tiny groups and nulls."""
    rng = random.Random(seed)
    points = [(1, rng.gauss(2, 1e-3), rng.gauss(46, 1e-3)) for _ in range(150)]
    points += [(1, rng.uniform(-3, 3), rng.uniform(44, 48)) for _ in range(150)]
    points += [(1, 2.0, 46.0)] * 200 + [
        (1, 46.0, 2.0),
        (1, 0.0, 0.0),
        (1, 9e11, -9e11),
        (1, 300.0, 1.0),
    ]
    points += [(2, float(x), float(y)) for x in range(-6, 7) for y in range(-6, 7)]
    points += [
        (3, 1.0, 1.0),
        (4, 1.0, 1.0),
        (4, -50.0, 7.0),
        (1, None, 46.0),
        (None, 2.0, 46.0),
        (5 + seed, 0.0, 0.0),
    ]
    rng.shuffle(points)
    return [(f"{seed}-{index}", *point) for index, point in enumerate(points)]


def find_nearest_brute_force(row, candidates, k):
    _, year, x, y = row
    eligible = [
        other
        for other in candidates
        if None not in (*row, *other) and other[1] == year and other != row
    ]
    return sorted(
        ((x - ox) * (x - ox) + (y - oy) * (y - oy), point_id)
        for point_id, _, ox, oy in eligible
    )[:k]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.integers(1, 400),
    st.integers(1, 25),
    st.integers(2, 3),
    st.sampled_from([3, 10_000]),
    st.integers(0, 99),
)
def test_kdtree_search_matches_brute_force(num_points, k, num_dims, max_coord, seed):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.integers(0, max_coord, (num_dims, size)).astype(float)
        for size in (num_points, 30)
    )
    distances = ((queries[:, :, None] - points[:, None, :]) ** 2).sum(axis=0)
    indices, _ = KdTree(points, k).nearest(queries)
    assert (
        indices.tolist() == np.argsort(distances, kind="stable")[:, :k].ravel().tolist()
    )


def test_mean_of_two_nearest_on_a_line(spark):
    values = {
        "1": (3.832, 100),
        "2": (3.831, 300),
        "3": (3.830, 200),
        "4": (3.839, 400),
        "6": (3.838, 500),
    }
    df = create_df(
        spark,
        f"{POINTS_SCHEMA}, value int",
        [(key, 2024, 43.7, *rest) for key, rest in values.items()],
    )
    means_df = with_nearest_others(df, PLANE, "id", "value", k=2)
    assert dict(collect_sorted_rows(means_df, "id", "nearest_mean")) == {
        "1": 250,
        "2": 150,
        "3": 200,
        "4": 300,
        "6": 250,
    }


def test_null_valued_neighbour_counts_towards_k_but_is_excluded_from_mean(spark):
    rows = [
        ("a", 1, 0.0, 0.0, 1),
        ("b", 1, 1.0, 0.0, None),
        ("c", 1, 3.0, 0.0, 10),
        ("d", 1, 9.0, 0.0, 50),
    ]
    means_df = with_nearest_others(
        create_df(spark, f"{POINTS_SCHEMA}, value int", rows), PLANE, "id", "value", k=2
    )
    assert dict(collect_sorted_rows(means_df, "id", "nearest_mean")) == {
        "a": 10,
        "b": 5.5,
        "c": 1,
        "d": 10,
    }


@pytest.mark.parametrize("tile_size", [8, 100_000])
def test_knn_self_join_matches_brute_force(spark, tile_size):
    points = generate_edge_case_points(0)
    points_df = create_df(spark, POINTS_SCHEMA, points).selectExpr("*", "1 AS value")
    result_df = with_nearest_others(points_df, PLANE, "id", "value", 5, tile_size)
    expected = {
        row[0]: [point_id for _, point_id in find_nearest_brute_force(row, points, 5)]
        for row in points
    }
    assert_rows_equal(
        collect_sorted_rows(result_df, "id", "nearest.id"), expected.items()
    )


def test_knn_with_sparse_candidates_matches_brute_force(spark):
    points = generate_edge_case_points(1)
    candidates = generate_edge_case_points(2)[:25]
    result_df = with_nearest(
        create_df(spark, POINTS_SCHEMA, points),
        create_df(spark, POINTS_SCHEMA, candidates),
        PLANE,
        ["id"],
        3,
        tile_size=8,
    )
    expected = {row[0]: find_nearest_brute_force(row, candidates, 3) for row in points}
    assert {
        row.id: [tuple(neighbour) for neighbour in row.nearest]
        for row in result_df.collect()
    } == expected


def test_spherical_knn_handles_antimeridian_and_poles(spark):
    rng = random.Random(7)

    def generate_points(count):
        coords = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(count)]
        return [(index, *point) for index, point in enumerate(coords)]

    def cosine_of_angle(a, b):
        (lon_a, lat_a), (lon_b, lat_b) = np.radians([a, b])
        return math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
            lat_b
        ) * math.cos(lon_a - lon_b)

    points = [*generate_points(300), (-1, 179.9, 0.0), (-2, 0.0, 89.9)]
    sites = [*generate_points(60), (-1, -179.9, 0.0), (-2, 180.0, 89.9)]
    schema = "id int, longitude double, latitude double"
    input_dfs = (
        create_df(spark, schema, rows).withColumns(to_cartesian())
        for rows in (points, sites)
    )
    result_df = with_nearest(*input_dfs, GLOBE, ["id"], k=1, tile_size=8)
    expected = [
        (key, [max(sites, key=lambda site: cosine_of_angle(coords, site[1:]))[0]])
        for key, *coords in points
    ]
    assert_rows_equal(collect_sorted_rows(result_df, "id", "nearest.id"), expected)


def test_no_candidates_returns_empty_lists(spark):
    result_df = with_nearest(
        create_df(spark, POINTS_SCHEMA, [("a", 1, 0.0, 0.0)]),
        create_df(spark, POINTS_SCHEMA, []),
        PLANE,
        ["id"],
        3,
    )
    assert collect_sorted_rows(result_df, "id", "nearest") == [("a", [])]


def test_searches_across_tiles_are_exact(spark):
    points = generate_edge_case_points(3)
    candidates = generate_edge_case_points(4)
    result_df = with_nearest(
        create_df(spark, POINTS_SCHEMA, points),
        create_df(spark, POINTS_SCHEMA, candidates),
        PLANE,
        ["id"],
        4,
        tile_size=16,
    )
    for *row, nearest in result_df.collect():
        assert list(map(tuple, nearest)) == find_nearest_brute_force(
            tuple(row), candidates, 4
        )


def create_random_points_df(spark, count):
    return spark.range(count).selectExpr(
        "string(id)", "1 AS year", "hash(id) / 1e9 AS x", "hash(id, 1) / 1e9 AS y"
    )


def test_candidates_are_preranked_only_when_duplicate_coordinates_skew_a_tile(
    spark, monkeypatch
):
    points_df = create_random_points_df(spark, 300)
    assert "Window" not in get_physical_plan(
        with_nearest(points_df, points_df, PLANE, ["id"], 3)
    )

    materialized = []
    monkeypatch.setattr(
        neighbours, "materialize", lambda df: materialized.append(df) or df
    )
    skewed_df = points_df.selectExpr("id", "year", "0D AS x", "0D AS y")
    result_df = with_nearest(skewed_df, skewed_df, PLANE, ["id"], 3, tile_size=100)
    assert [df.count() for df in materialized] == [3] and collect_sorted_rows(
        result_df, "nearest.id"
    ) == [(["0", "1", "10"],)] * 300


def test_neighbour_lists_are_not_materialized_when_only_aggregated(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    points_df = create_random_points_df(spark, 3000).selectExpr("*", "2 AS value")
    result_df = with_nearest_others(
        points_df, PLANE, "id", "value", 3, tile_size=1500, kept="size(nearest)"
    )
    assert (
        collect_sorted_rows(result_df, "nearest", "nearest_mean") == [(3, 2.0)] * 3000
    )
    list_counts = [
        df.filter("to_json(struct(*)) LIKE '%squared_distance%'").count()
        for df in materialized
    ]
    assert 0 < max(list_counts) < 600


def create_single_vintage_sales_df(spark, count):
    sales_df = create_random_points_df(spark, count).toDF(
        "id_mutation", "millesime", "longitude", "latitude"
    )
    return sales_df.selectExpr("*", "2000D AS prix_m2", "50D AS total_surface")


def test_with_verdict_bounds_neighbour_batch_size_for_large_vintage(
    spark, small_searches
):
    verdicts_df = with_verdict(create_single_vintage_sales_df(spark, 60_000))
    assert collect_sorted_rows(
        verdicts_df.groupBy("verdict", "prix_m2_knn_10").count()
    ) == [("kept", 2000, 60_000)]


def test_nearby_prices_bounds_batch_size_for_long_neighbour_lists(
    spark, small_searches
):
    prices_df = nearby_prices(create_single_vintage_sales_df(spark, 36_000))
    summary_df = prices_df.selectExpr(
        "size(array_distinct(voisins)) AS listed", "nb_voisins", "prix_m2_voisins"
    )
    assert collect_sorted_rows(summary_df.groupBy(*summary_df.columns).count()) == [
        (20, 20, 2000, 36_000)
    ]


def test_tile_size_is_bounded_around_dense_cluster(spark):
    stddev = "if(id % 3 = 0, 1e-4, 5)"
    df = spark.range(60_000).selectExpr(
        "1 AS year", f"2 + randn(1) * {stddev} AS x", f"46 + randn(2) * {stddev} AS y"
    )
    tile_counts_df = (
        Tiling.fit(df, PLANE, tile_size=2000).assign(df).groupBy("_tile").count()
    )
    assert tile_counts_df.selectExpr("max(count)").first()[0] < 3000


def test_box_join_includes_bounds_without_duplicates(spark):
    points_df = create_df(
        spark,
        "x double, y double",
        [(float(x), float(y)) for x in range(-5, 6) for y in range(-5, 6)],
    )
    boxes_df = create_df(
        spark,
        "name string, low double, high double",
        [("wide", -3.0, 4.0), ("dot", 2.0, 2.0), ("off", 8.0, 9.0)],
    )
    pairs_df = join_within_boxes(
        points_df, boxes_df, {"x": ("low", "high"), "y": ("low", "high")}, side=2
    )
    assert collect_sorted_rows(pairs_df.groupBy("name").count()) == [
        ("dot", 1),
        ("wide", 64),
    ]


@pytest.mark.parametrize("witnesses", [1, 16])
def test_single_linkage_clusters_match_brute_force(spark, witnesses):
    rng = random.Random(5)
    points = [(rng.uniform(-12, 12), rng.uniform(-12, 12)) for _ in range(600)] + [
        (0.5, 0.5)
    ] * 100
    points += [(20.0, 20.0), (21.0, 20.0), (22.0000001, 20.0)]
    points_df = create_df(
        spark,
        "id int, x double, y double",
        [(index, *point) for index, point in enumerate(points)],
    )
    clusters_df = (
        cluster_by_distance(points_df, "id", Space(["x", "y"]), 1, witnesses)
        .groupBy("cluster")
        .agg({"id": "collect_list"})
    )
    expected = find_connected_components(
        range(len(points)), lambda a, b: math.dist(points[a], points[b]) <= 1
    )
    assert {frozenset(members) for _, members in clusters_df.collect()} == expected


@pytest.mark.parametrize(
    ("tile_size", "bundle_size"), [(32, 32), (32, 2), (100_000, 32)]
)
def test_count_within_radius_matches_brute_force(spark, tile_size, bundle_size):
    rng = random.Random(6)

    def generate_points(num_ids, count):
        rows = [
            (str(rng.randrange(num_ids)), rng.gauss(0, 2), rng.gauss(0, 2))
            for _ in range(count)
        ]
        return (
            rows
            + rows[:5]
            + [(str(rng.randrange(num_ids)), 0.0, 0.0) for _ in range(count // 2)]
        )

    centres = [*generate_points(150, 100), ("alone", 99.0, 99.0)]
    targets = generate_points(900, 600)
    matches = {key: [] for key, _, _ in centres}
    for key, *centre in centres:
        matches[key] += [
            (target_id, math.dist(centre, xy))
            for target_id, *xy in targets
            if math.dist(centre, xy) <= 1
        ]
    expected = [
        (key, len(dict(hits)), min((d for _, d in hits), default=None))
        for key, hits in matches.items()
    ]
    input_dfs = (
        create_df(spark, "id string, x double, y double", rows)
        for rows in (centres, targets)
    )
    assert_rows_equal(
        collect_sorted_rows(
            count_within_radius(
                *input_dfs, Space(["x", "y"]), 1, tile_size, bundle_size
            )
        ),
        expected,
    )


def test_multipoint_ids_in_dense_area_are_counted_without_emitting_pairs(spark):
    def create_dense_df(n):
        return spark.range(2 * n).selectExpr(
            "string(id DIV 2) AS id", f"rand({n}) AS x", f"rand({n + 1}) AS y"
        )

    for num_sites in (200, 400):
        matches_df = aggregate_tile_matches(
            create_dense_df(num_sites),
            create_dense_df(10 * num_sites),
            Space(["x", "y"]),
            2,
            3000,
            bundle_size=32,
        )
        row_count, pair_count, match_count = matches_df.selectExpr(
            "count(*)", "count(thing)", "sum(count)"
        ).first()
        assert (row_count, pair_count, match_count) == (
            4 * num_sites,
            0,
            num_sites * 10 * num_sites,
        )


def test_count_in_range_matches_brute_force():
    rng = np.random.default_rng(8)

    def generate_bundles(count):
        owners = np.sort(rng.integers(0, count, count))
        return Bundles(
            rng.normal(size=(2, count)).round(1), owners, np.arange(count) % 10 == 0
        )

    centres = generate_bundles(1500)
    targets = generate_bundles(2000)
    sizes = rng.integers(1, 5, 2000)
    in_range = ((centres.positions[:, :, None] - targets.positions[:, None]) ** 2).sum(
        axis=0
    ) <= 1.05**2
    pairs = set(
        zip(
            *(
                side.owner[indices].tolist()
                for side, indices in zip((centres, targets), np.nonzero(in_range))
            )
        )
    )
    partial_pairs = {
        (centre, owner)
        for centre, owner in pairs
        if centres.is_partial[centre] or targets.is_partial[owner]
    }
    counted_centres, counted_owners = np.array(list(pairs - partial_pairs)).T

    counts, *pair_columns = count_in_range(centres, targets, sizes, 1.05)
    assert (
        counts.tolist()
        == np.bincount(counted_centres, sizes[counted_owners], 1500).tolist()
    )
    assert sorted(zip(*pair_columns)) == sorted(partial_pairs)


def test_kdtree_search_does_not_duplicate_results_in_memory():
    rng = np.random.default_rng(0)
    points = rng.random((2, 500))
    queries = rng.random((2, 200_000)).round(3)
    tree = KdTree(points, 6)
    tracemalloc.start()
    try:
        indices, distances = (
            result.reshape(-1, 6)[::97] for result in tree.nearest(queries)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    sq_distances = ((queries[:, ::97, None] - points[:, None, :]) ** 2).sum(axis=0)
    assert (indices == np.argsort(sq_distances)[:, :6]).all() and (
        distances == np.sort(sq_distances)[:, :6]
    ).all()
    assert peak_bytes < 32e6
