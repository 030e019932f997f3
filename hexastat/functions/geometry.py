"""Point and outline (multipolygon) geometries as plain structs, which Catalyst can optimize and Parquet can store.

A point is `struct<x, y, srid>`. An outline is `struct<srid, polygons>`; a polygon is an array of closed
rings, exterior ring first, and a ring is an array of `struct<x, y>`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84 = 4326
LAMBERT_93 = 2154

POLYGONS_TYPE = "array<array<array<struct<x: double, y: double>>>>"
OUTLINE_TYPE = f"struct<srid: int, polygons: {POLYGONS_TYPE}>"


def point(x: str, y: str, srid: int = WGS84) -> Column:
    """Build a point struct, or null if either coordinate is null. In a geographic CRS, x is the longitude."""
    return F.expr(
        f"if({x} IS NULL OR {y} IS NULL, NULL, named_struct('x', {x}, 'y', {y}, 'srid', {srid}))"
    )


def make_outline(polygons: str, srid: str) -> Column:
    """Build an outline struct from an array of polygons and an SRID."""
    return F.expr(f"named_struct('srid', {srid}, 'polygons', {polygons})")


def edges_sql(ring: str) -> str:
    """Return SQL for the edges of a closed ring, as structs with the endpoints in fields `0` and `1`."""
    return f"arrays_zip(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring}) - 1))"


def signed_area_sql(ring: str) -> str:
    """Return SQL for the signed area of a ring, positive for counter-clockwise winding."""
    # Offset y by the first vertex, since northings in the millions would lose precision on small areas.
    trapezoid = f"(e.`0`.x - e.`1`.x) * (e.`0`.y + e.`1`.y - 2 * {ring}[0].y)"
    return f"aggregate({edges_sql(ring)}, 0D, (twice, e) -> twice + {trapezoid}) / 2"


def area(shape: str) -> Column:
    """Compute the planar area of an outline, excluding holes."""
    signed_area_fn = f"(r, i) -> if(i = 0, 1, -1) * abs({signed_area_sql('r')})"
    ring_areas = (
        f"flatten(transform({shape}.polygons, p -> transform(p, {signed_area_fn})))"
    )
    return F.expr(f"aggregate({ring_areas}, 0D, (total, part) -> total + part)")


def perimeter(shape: str) -> Column:
    """Compute the total planar length of all rings in an outline."""
    edge_length = "hypot(e.`1`.x - e.`0`.x, e.`1`.y - e.`0`.y)"
    add_ring_length = f"(total, r) -> aggregate({edges_sql('r')}, total, (so_far, e) -> so_far + {edge_length})"
    return F.expr(f"aggregate(flatten({shape}.polygons), 0D, {add_ring_length})")


def polygon_count(shape: str) -> Column:
    """Count the polygons in an outline."""
    return F.expr(f"array_size({shape}.polygons)")


def hole_count(shape: str) -> Column:
    """Count the holes (interior rings) in an outline."""
    return F.expr(
        f"array_size(flatten({shape}.polygons)) - array_size({shape}.polygons)"
    )


def vertices(shape: str) -> Column:
    """Return all vertices of an outline, including the closing vertex of each ring."""
    return F.expr(f"flatten(flatten({shape}.polygons))")


def outline_measures(shape: str) -> dict[str, Column]:
    """Return area, perimeter, polygon count and hole count by output column name; all null for a null outline."""
    return {
        "aire_m2": area(shape),
        "perimetre_m": perimeter(shape),
        "nb_polygones": polygon_count(shape),
        "nb_trous": hole_count(shape),
    }


def orient_rings(shape: str, shells_clockwise: bool = False) -> Column:
    """Normalize the winding order so that exterior rings and holes have opposite orientations."""
    has_shell_winding = f"({signed_area_sql('r')} {'<' if shells_clockwise else '>'} 0)"
    orient_fn = f"(r, i) -> if({has_shell_winding} = (i = 0), r, reverse(r))"
    return make_outline(
        f"transform({shape}.polygons, p -> transform(p, {orient_fn}))", f"{shape}.srid"
    )


def interior_point(shape: str) -> Column:
    """Return a point strictly inside an outline. A centroid can fall outside one that is concave or has holes.

    Intersects each polygon with a horizontal scanline near mid-height that avoids every vertex, then takes the
    midpoint of the widest interior segment. The result is independent of winding order and starting vertex.
    """
    y_below = "array_max(filter(s.ys, h -> h <= s.middle))"
    y_above = "array_min(filter(s.ys, h -> h > s.middle))"
    crossing_x = (
        "(e.`0`.x * (e.`1`.y - s.y) - e.`1`.x * (e.`0`.y - s.y)) / (e.`1`.y - e.`0`.y)"
    )
    crossings = f"transform(filter({edges_sql('r')}, e -> (e.`0`.y > s.y) != (e.`1`.y > s.y)), e -> {crossing_x})"
    segment = "named_struct('width', s.xs[i + 1] - s.xs[i], 'x', (s.xs[i] + s.xs[i + 1]) / 2, 'y', s.y)"
    steps_per_polygon = (
        "named_struct('rings', s, 'ys', flatten(s).y, 'middle', (array_min(s[0].y) + array_max(s[0].y)) / 2)",
        f"named_struct('rings', s.rings, 'y', ({y_below} + {y_above}) / 2)",
        f"named_struct('y', s.y, 'xs', sort_array(flatten(transform(s.rings, r -> {crossings}))))",
        f"transform(sequence(0, size(s.xs) - 2, 2), i -> {segment})",
    )
    segments = f"{shape}.polygons"
    for step in steps_per_polygon:
        segments = f"transform({segments}, s -> {step})"
    widest = f"array(array_max(flatten({segments})))"
    midpoint = f"transform({widest}, _widest -> named_struct('x', _widest.x, 'y', _widest.y, 'srid', {shape}.srid))[0]"
    return F.expr(f"if({shape} IS NULL, NULL, {midpoint})")


def point_ewkt(point_col: str) -> Column:
    """Serialize a point as extended well-known text (EWKT) for spatial databases."""
    return F.expr(
        f"concat('SRID=', {point_col}.srid, ';POINT(', {point_col}.x, ' ', {point_col}.y, ')')"
    )


def outline_ewkt(shape: str) -> Column:
    """Serialize an outline as an EWKT multipolygon."""

    def format_list(array_expr: str, item_var: str, item_expr: str) -> str:
        return f"concat('(', array_join(transform({array_expr}, {item_var} -> {item_expr}), ','), ')')"

    polygons = format_list(
        f"{shape}.polygons",
        "p",
        format_list("p", "r", format_list("r", "v", "concat(v.x, ' ', v.y)")),
    )
    return F.expr(f"concat('SRID=', {shape}.srid, ';MULTIPOLYGON', {polygons})")
