"""Tests for polygon dissolve, point-in-polygon lookups and shared borders."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from hexastat.functions.geometry import OUTLINE_TYPE, interior_point, outline_measures
from hexastat.kernels.rings import signed_area
from hexastat.operators.containment import (
    find_shapes_within_distance,
    with_containing_shapes,
)
from hexastat.operators.outlines import dissolve, find_shared_borders
from tests.support import (
    assert_rows_equal,
    get_max_partition_share,
    create_df,
    find_connected_components,
    contains_point,
    make_ring,
    collect_sorted_rows,
    shape,
    square,
)

SHAPES_SCHEMA = f"name string, s {OUTLINE_TYPE}"

ASCII_GRID_CASES = {
    "side by side": ("##", (2, 6, 1, 0)),
    "apart": ("#.#", (2, 8, 2, 0)),
    "corner contact": ("#. .#", (2, 8, 2, 0)),
    "lake": ("### #.# ###", (8, 16, 1, 1)),
    "lake touching the coast": ("##. #.# ###", (7, 16, 1, 1)),
    "two lakes touching": ("#### #.## ##.# ####", (14, 24, 1, 2)),
    "gap between four pieces": (".#. #.# .#.", (4, 16, 4, 0)),
    "island in a lake": ("##### #...# #.#.# #...# #####", (17, 36, 2, 1)),
    None: ("####### #.....# #.###.# #.#.#.# #.###.# #.....# #######", (32, 64, 2, 2)),
}


def parse_grid_cells(grid):
    return {
        (x, y)
        for y, row in enumerate(grid.split())
        for x, char in enumerate(row)
        if char == "#"
    }


def tiles(spark, groups, seed=0):
    """Create a DataFrame of unit squares, each with a random winding order and starting vertex."""
    rng, rows = random.Random(seed), []
    for name, cells in groups.items():
        for x, y in cells:
            corners = square(x, y)[:4][:: rng.choice((1, -1))]
            start = rng.randrange(4)
            rows.append((name, shape([corners[start:] + corners[: start + 1]])))
    rng.shuffle(rows)
    return create_df(spark, SHAPES_SCHEMA, rows)


def generate_random_cell_groups():
    rng = random.Random(1)
    return {
        str(n): {
            (x, y) for x in range(7) for y in range(7) if rng.random() < 0.4 + n / 100
        }
        for n in range(50)
    }


def test_dissolved_grids_have_expected_measures(spark):
    dissolved_df = dissolve(
        tiles(
            spark,
            {
                name: parse_grid_cells(grid)
                for name, (grid, _) in ASCII_GRID_CASES.items()
            },
        ),
        ["name"],
        "s",
    )
    measures_df = dissolved_df.withColumns(outline_measures("s")).drop("s")
    assert_rows_equal(
        collect_sorted_rows(measures_df),
        [(name, *measures) for name, (_, measures) in ASCII_GRID_CASES.items()],
    )


def test_each_polygon_covers_exactly_one_connected_component(spark):
    groups = generate_random_cell_groups() | {
        name: parse_grid_cells(grid) for name, (grid, _) in ASCII_GRID_CASES.items()
    }
    cells = [(x, y) for x in range(7) for y in range(7)]
    for name, outline in dissolve(tiles(spark, groups), ["name"], "s").collect():
        covered_cells = {
            frozenset(
                (x, y) for x, y in cells if contains_point([polygon], x + 0.5, y + 0.5)
            )
            for polygon in outline.polygons
        }
        assert covered_cells == find_connected_components(
            groups[name], lambda a, b: math.dist(a, b) == 1
        )
        for polygon in outline.polygons:
            for ring_index, ring in enumerate(polygon):
                assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
                assert (
                    signed_area(np.array([complex(*point) for point in ring])) > 0
                ) == (ring_index == 0)


def test_dissolve_is_independent_of_row_order_and_winding(spark):
    first, second = (
        dict(
            dissolve(
                tiles(spark, generate_random_cell_groups(), seed), ["name"], "s"
            ).collect()
        )
        for seed in (1, 2)
    )
    assert first == second


def test_overlapping_outlines_are_rejected(spark):
    with pytest.raises(PythonException, match="overlap"):
        dissolve(
            create_df(spark, SHAPES_SCHEMA, [("a", shape([square(0, 0)]))] * 2),
            ["name"],
            "s",
        ).collect()


def test_interior_point_is_inside_regardless_of_winding(spark):
    dissolved_df = dissolve(tiles(spark, generate_random_cell_groups()), ["name"], "s")
    reversed_expr = "transform(s.polygons, p -> transform(p, r -> reverse(r)))"
    outlines_df = dissolved_df.selectExpr(
        "s", f"named_struct('srid', s.srid, 'polygons', {reversed_expr}) AS t"
    )
    for outline, point, reversed_point in outlines_df.select(
        "s", interior_point("s"), interior_point("t")
    ).collect():
        assert point == reversed_point and contains_point(
            outline.polygons, point.x, point.y
        )


def test_shared_borders_exclude_single_point_contacts(spark):
    shapes = [
        ("around", shape([square(0, 0, 3), square(1, 1)])),
        ("enclave", shape([square(1, 1)[::-1]])),
        ("beside", shape([square(3, 0, 3)])),
        ("corner", shape([square(-1, -1)])),
    ]
    borders_df = find_shared_borders(
        create_df(spark, SHAPES_SCHEMA, shapes), "name", "s"
    )
    assert collect_sorted_rows(borders_df) == [
        ("around", "beside", 3.0),
        ("around", "enclave", 4.0),
    ]


@pytest.mark.parametrize("cell", [0.7, 100])
def test_containment_matches_brute_force(spark, cell):
    rng = random.Random(2)
    star = make_ring(
        *(
            (r * math.cos(i * math.tau / 14), r * math.sin(i * math.tau / 14))
            for i, r in enumerate([5, 2] * 7)
        )
    )
    shapes = {
        "star": shape([star, square(-1, -1, 2)]),
        "islands": shape([square(-4, -4, 3)], [square(2, 2, 2)[::-1]]),
    }
    points = [(rng.uniform(-6, 6), rng.uniform(-6, 6)) for _ in range(400)] + [
        (-4.5, 2.0),
        (1.5, 0.0),
        (-1.5, 1.0),
    ]
    points_df = create_df(spark, "x double, y double", [*points, (None, None)])
    result_df = with_containing_shapes(
        points_df,
        create_df(spark, SHAPES_SCHEMA, shapes.items()),
        "name",
        "s",
        cell,
        cell,
    )
    expected = {
        point: {
            name for name, s in shapes.items() if contains_point(s["polygons"], *point)
        }
        for point in points
    }
    assert {(x, y): set(names) for x, y, names in result_df.collect()} == {
        **expected,
        (None, None): set(),
    }


@pytest.mark.parametrize(("crowded_x", "inside"), [("0.5", 9000), ("NULL", 6000)])
def test_duplicate_coordinates_do_not_skew_partitions(unaided, crowded_x, inside):
    points_df = unaided.range(9000).selectExpr(
        "id", f"double(if(id % 3 = 0, {crowded_x}, id / 10)) AS x", "0.5D AS y"
    )
    shapes_df = create_df(
        unaided,
        SHAPES_SCHEMA,
        [("strip", shape([make_ring((0, 0), (900, 0), (900, 1), (0, 1))]))],
    )
    result_df = with_containing_shapes(
        points_df, shapes_df, "name", "s", cell_width=1, cell_height=1, slice_size=20
    )
    assert (
        result_df.count() == 9000
        and result_df.filter("containing = array('strip')").count() == inside
    )
    assert get_max_partition_share(result_df) < 0.2


def test_distance_is_zero_inside_polygon_but_not_in_holes(spark):
    shapes_df = create_df(
        spark,
        SHAPES_SCHEMA,
        [("holed", shape([square(0, 0, 100), square(40, 40, 20)]))],
    )
    distance_by_point = {
        (20.0, 20.0): 0,
        (42.0, 50.0): 2,
        (50.0, 50.0): None,
        (-3.0, -4.0): 5,
        (50.0, 104.0): 4,
        (-4.0, -4.0): None,
    }
    result_df = find_shapes_within_distance(
        create_df(spark, "x double, y double", distance_by_point),
        shapes_df,
        "name",
        "s",
        5,
    )
    assert_rows_equal(
        collect_sorted_rows(result_df, "x", "y", "distance"),
        [(*point, float(d)) for point, d in distance_by_point.items() if d is not None],
    )
