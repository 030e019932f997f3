"""Dissolve and compare the outlines of a map layer by decomposing them into edges.

Shapes must not overlap, and adjacent shapes must have identical vertices along their shared border, as in
administrative boundary layers. A shared border then consists of the same edges traversed in opposite directions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.geometry import OUTLINE_TYPE, edges_sql, signed_area_sql
from hexastat.kernels.rings import assemble_polygons, outlines_to_arrow, trace_rings

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")


def edges(shapes: DataFrame, keys: Sequence[str], shape_col: str) -> DataFrame:
    """Explode the outlines in `shape_col` into edges, with the lexicographically smaller endpoint as (`x1`, `y1`).

    `side` is 1 if the shape lies to the left of the edge and -1 if to the right, regardless of winding order.
    """
    keys = list(keys)
    return (
        shapes.selectExpr(*keys, f"explode({shape_col}.polygons) AS _polygon")
        .selectExpr(*keys, "posexplode(_polygon) AS (_index, _ring)")
        .selectExpr(
            *keys,
            "_ring",
            f"if(({signed_area_sql('_ring')} > 0) = (_index = 0), 1, -1) AS side",
        )
        .selectExpr(*keys, "side", f"inline({edges_sql('_ring')}) AS (_from, _to)")
        .filter("_from.x != _to.x OR _from.y != _to.y")
        .selectExpr(
            "*",
            "_from.x < _to.x OR (_from.x = _to.x AND _from.y < _to.y) AS _ascending",
        )
        .selectExpr(
            *keys,
            "if(_ascending, _from.x, _to.x) AS x1",
            "if(_ascending, _from.y, _to.y) AS y1",
            "if(_ascending, _to.x, _from.x) AS x2",
            "if(_ascending, _to.y, _from.y) AS y2",
            "if(_ascending, side, -side) AS side",
        )
    )


def dissolve(shapes: DataFrame, keys: Sequence[str], shape_col: str) -> DataFrame:
    """Return each group's keys and the union of its outlines in `shape_col`, omitting groups with no outline.

    Interior borders cancel out in a distributed aggregation over all edges, so a task receives only the edges of
    the outline it returns. The resulting geometry is valid and independent of row order and winding order.
    """
    keys = list(keys)

    def assemble_outline(boundary: pa.Table) -> pa.Table:
        x1, y1, x2, y2, side, srid = (
            boundary[name].to_numpy() for name in (*EDGE_COLUMNS, "side", "_srid")
        )
        if (np.abs(side) != 1).any() or (srid != srid[0]).any():
            raise ValueError(
                f"Outlines overlap or differ in coordinate system: {boundary.select(keys).to_pylist()[0]}"
            )
        starts, ends = x1 + 1j * y1, x2 + 1j * y2
        rings = trace_rings(
            np.where(side > 0, starts, ends).tolist(),
            np.where(side > 0, ends, starts).tolist(),
        )
        polygons = assemble_polygons(
            sorted(rings, key=lambda ring: ring[:2].view(float).tolist())
        )
        return (
            boundary.select(keys)
            .slice(0, 1)
            .append_column(shape_col, outlines_to_arrow([polygons], srid[0]))
        )

    schema = StructType(
        [
            *shapes.select(*keys).schema,
            StructField(shape_col, DataType.fromDDL(OUTLINE_TYPE)),
        ]
    )
    all_edges = edges(
        shapes.selectExpr("*", f"{shape_col}.srid AS _srid"),
        [*keys, "_srid"],
        shape_col,
    )
    outer_edges = (
        all_edges.groupBy(*keys, "_srid", *EDGE_COLUMNS)
        .agg(*aliased_exprs(side="sum(side)"))
        .filter("side != 0")
    )
    return outer_edges.groupBy(*keys).applyInArrow(assemble_outline, schema)


def find_shared_borders(shapes: DataFrame, key: str, shape_col: str) -> DataFrame:
    """Return each pair of adjacent shapes as keys `a` < `b`, with the `length` of their shared border."""
    # An edge has two sides, so it belongs to at most two shapes.
    edge_owners = (
        edges(shapes, [key], shape_col)
        .groupBy(*EDGE_COLUMNS)
        .agg(*aliased_exprs(a=f"min({key})", b=f"max({key})"))
    )
    return (
        edge_owners.filter("a < b")
        .groupBy("a", "b")
        .agg(*aliased_exprs(length="sum(hypot(x2 - x1, y2 - y1))"))
    )
