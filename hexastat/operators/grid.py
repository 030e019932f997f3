"""Bounding-box queries on points: an equi-join on regular grid cells and a file layout for data skipping."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hexastat.functions.expressions import double_literal, aliased_exprs

# Partition column of a spatially clustered table: a cell of about 1.4 degrees in a 256 x 256 grid.
CELL_COLUMN = "cellule"

# Maximum number of bounding rectangles in the pushed-down filter, regardless of how many boxes are queried.
MAX_PUSHDOWN_RECTANGLES = 200

_Z_ORDER_BITS = 26
_CELL_BITS = 8


def join_within_boxes(
    points: DataFrame,
    boxes: DataFrame,
    bounds: Mapping[str, tuple[str, str]],
    side: float,
) -> DataFrame:
    """Join each point to every box that contains it (bounds inclusive), returning each pair exactly once.

    `bounds` maps each coordinate column of `points` to SQL expressions for a box's lower and upper bound. A box is
    replicated to each cell it overlaps, so the cell size `side` should be close to the size of a typical box; it
    does not affect the result. The two inputs must not share column names.
    """

    def cell_index_sql(coordinate: str) -> str:
        return f"floor(({coordinate}) / {double_literal(side)})"

    points = points.selectExpr(
        "*", *(f"{cell_index_sql(axis)} AS _cell_{axis}" for axis in bounds)
    )
    for axis, (low, high) in bounds.items():
        boxes = boxes.selectExpr(
            "*",
            f"explode(sequence({cell_index_sql(low)}, {cell_index_sql(high)})) AS _cell_{axis}",
        )
    join_keys = [f"_cell_{axis}" for axis in bounds]
    within_bounds = " AND ".join(
        f"{axis} >= {low} AND {axis} <= {high}" for axis, (low, high) in bounds.items()
    )
    return points.join(boxes, join_keys).filter(within_bounds).drop(*join_keys)


def _quantize_coordinate(degrees: str, bits: int) -> str:
    """Return SQL that maps a coordinate to one of 2^bits equal bins from -180 to 180 degrees; null maps to bin 0."""
    finest_bin = f"floor(least(greatest((({degrees}) + 180) / 360, 0), 1) * {2**_Z_ORDER_BITS - 1})"
    return f"shiftright({finest_bin}, {_Z_ORDER_BITS - bits})"


def _z_order(x_bin: str, y_bin: str) -> str:
    # Interleave the bits: parsing binary digits as base 4 inserts a zero bit between adjacent digits.
    return (
        f"(bigint(conv(bin({x_bin}), 4, 10)) + 2 * bigint(conv(bin({y_bin}), 4, 10)))"
    )


def cluster_by_z_order(
    df: DataFrame, longitude: str, latitude: str, tie_breaker: str
) -> DataFrame:
    """Sort rows in Z-order and add `CELL_COLUMN`, the column to partition by when writing.

    Each file and page then covers a small area, so Parquet's min/max statistics on the coordinates act as a
    spatial index. `tie_breaker` spreads rows with identical or missing coordinates across several files.
    """
    z_value = _z_order(
        _quantize_coordinate(longitude, _Z_ORDER_BITS),
        _quantize_coordinate(latitude, _Z_ORDER_BITS),
    )
    indexed = df.selectExpr("*", f"{z_value} AS _curve")
    indexed = indexed.selectExpr(
        "*",
        f"int(shiftright(_curve, {2 * (_Z_ORDER_BITS - _CELL_BITS)})) AS {CELL_COLUMN}",
    )
    return (
        indexed.repartitionByRange("_curve", tie_breaker)
        .sortWithinPartitions(CELL_COLUMN, "_curve")
        .drop("_curve")
    )


def prefilter_by_boxes(
    points: DataFrame, boxes: DataFrame, bounds: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Prune the scan of a spatially clustered table to the rows that may fall within any of `boxes`.

    `bounds` gives the boxes' longitude bounds, then their latitude bounds. Only partitions that overlap a box
    are listed. Within them, pushed-down rectangles skip pages. Each rectangle encloses the boxes of one cell, on
    the finest grid with at most `MAX_PUSHDOWN_RECTANGLES` occupied cells. The data collected to the driver is
    bounded by the grids, regardless of the number of boxes.
    """
    boxes = boxes.selectExpr(
        *(bound for pair in bounds.values() for bound in pair)
    ).toDF("x0", "x1", "y0", "y1")
    boxes = box_cells = boxes.filter("x0 <= x1 AND y0 <= y1")
    for axis in "xy":
        bins = f"sequence({_quantize_coordinate(f'{axis}0', _CELL_BITS)}, {_quantize_coordinate(f'{axis}1', _CELL_BITS)})"
        box_cells = box_cells.selectExpr("*", f"explode({bins}) AS {axis}")
    cells = [
        str(cell)
        for (cell,) in box_cells.selectExpr(_z_order("x", "y")).distinct().collect()
    ]
    if not cells:
        return points.filter("false")

    corner = _z_order(
        _quantize_coordinate("x0", _Z_ORDER_BITS),
        _quantize_coordinate("y0", _Z_ORDER_BITS),
    )
    grids = boxes.selectExpr(
        f"{corner} AS corner", f"explode(sequence(0, {2 * _Z_ORDER_BITS}, 2)) AS shift"
    )
    grids = grids.groupBy("shift").agg(
        *aliased_exprs(squares="count(DISTINCT shiftright(corner, shift))")
    )
    (shift,) = (
        grids.filter(f"squares <= {MAX_PUSHDOWN_RECTANGLES}")
        .selectExpr("min(shift)")
        .first()
    )
    rectangles = boxes.groupBy(*aliased_exprs(square=f"shiftright({corner}, {shift})"))
    rectangles = rectangles.agg(
        *aliased_exprs(x0="min(x0)", x1="max(x1)", y0="min(y0)", y1="max(y1)")
    ).drop("square")
    filter_template = " AND ".join(
        f"{axis} >= {{}} AND {axis} <= {{}}" for axis in bounds
    )
    pushdown_filter = " OR ".join(
        f"({filter_template.format(*map(double_literal, row))})"
        for row in rectangles.collect()
    )
    return points.filter(f"{CELL_COLUMN} IN ({', '.join(cells)})").filter(
        pushdown_filter
    )
