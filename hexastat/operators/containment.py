"""Spatial joins between points (planar `x` and `y` columns) and outlines in the same coordinate system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import double_literal, aliased_exprs
from hexastat.operators.grid import join_within_boxes
from hexastat.operators.outlines import EDGE_COLUMNS, edges
from hexastat.operators.skew import HOT_GROUP_THRESHOLD, slice_and_replicate
from hexastat.storage.scratch import materialize

_CELL_KEY = ["_row", "_column"]


def with_containing_shapes(
    points: DataFrame,
    shapes: DataFrame,
    key: str,
    shape_col: str,
    cell_width: float = 4000,
    cell_height: float = 1000,
    slice_size: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Add `containing`, the keys of the shapes that contain each point. Points in a hole count as outside.

    Uses ray casting: a point is inside if an eastward ray from it crosses the boundary an odd number of times.
    The ray only intersects edges at the point's `y`, so shapes are split into horizontal bands, and each grid
    cell lists the bands that overlap it. Each point joins to one cell, so no aggregation is needed afterwards.
    Points in hot cells are split into slices of about `slice_size`. Cell and slice sizes do not affect the result.
    """
    width = double_literal(cell_width)
    height = double_literal(cell_height)
    bands = (
        edges(shapes, [key], shape_col)
        .selectExpr(
            "*",
            f"explode(sequence(floor(y1 / {height}), floor(y2 / {height}))) AS _row",
        )
        .groupBy(key, "_row")
        .agg(
            *aliased_exprs(
                west="min(x1)",
                east="max(x2)",
                edges=f"collect_list(struct({', '.join(EDGE_COLUMNS)}))",
            )
        )
    )
    cells = (
        bands.selectExpr(
            "*",
            f"explode(sequence(floor(west / {width}), floor(east / {width}))) AS _column",
        )
        .groupBy(*_CELL_KEY)
        .agg(
            *aliased_exprs(
                _bands=f"collect_list(struct({key} AS key, west, east, edges))"
            )
        )
    )
    binned_points = materialize(
        points.selectExpr(
            "*", f"floor(y / {height}) AS _row", f"floor(x / {width}) AS _column"
        )
    )
    hot_cells = (
        binned_points.groupBy(*_CELL_KEY)
        .agg(*aliased_exprs(_slices=f"ceil(count(*) / {slice_size})"))
        .filter("_slices > 1")
    )
    binned_points, cells = slice_and_replicate(
        binned_points, cells, _CELL_KEY, materialize(hot_cells)
    )

    crosses_ray = "e -> (e.y1 > y) != (e.y2 > y) AND x < e.x1 + (y - e.y1) * try_divide(e.x2 - e.x1, e.y2 - e.y1)"
    contains_point = f"band -> x >= band.west AND x <= band.east AND size(filter(band.edges, {crosses_ray})) % 2 = 1"
    # Materialize the cells so that Spark knows their size and broadcasts them only if they are small.
    joined = binned_points.join(materialize(cells), [*_CELL_KEY, "_slice"], "left")
    return joined.select(
        *points.columns,
        *aliased_exprs(
            containing=f"coalesce(filter(_bands, {contains_point}).key, array())"
        ),
    )


def find_shapes_within_distance(
    points: DataFrame, shapes: DataFrame, key: str, shape_col: str, max_distance: float
) -> DataFrame:
    """Pair each distinct row of `points` with the `key` and `distance` of every shape at most `max_distance` away.

    The distance is 0 inside a shape. Otherwise it is measured to the nearest point on the shape's boundary.
    """
    point_cols = points.columns
    containment = with_containing_shapes(points, shapes, key, shape_col).selectExpr(
        *point_cols, f"explode_outer(containing) AS {key}"
    )
    radius = double_literal(max_distance)
    edge_bounds = {
        "x": (f"x1 - {radius}", f"x2 + {radius}"),
        "y": (f"least(y1, y2) - {radius}", f"greatest(y1, y2) + {radius}"),
    }
    projection_factor = "try_divide((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1), pow(x2 - x1, 2) + pow(y2 - y1, 2))"
    near_boundary = (
        join_within_boxes(
            points, edges(shapes, [key], shape_col), edge_bounds, 4 * max_distance
        )
        .withColumn("_along", F.expr(f"least(greatest({projection_factor}, 0), 1)"))
        .selectExpr(
            *point_cols,
            key,
            "hypot(x - x1 - _along * (x2 - x1), y - y1 - _along * (y2 - y1)) AS distance",
        )
        .filter(f"distance <= {radius}")
    )
    matches = near_boundary.unionByName(
        containment.dropna(subset=[key]).withColumn("distance", F.lit(0.0))
    )
    return matches.groupBy(*point_cols, key).agg(
        *aliased_exprs(distance="min(distance)")
    )
