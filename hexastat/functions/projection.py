"""Column expressions that convert between Lambert-93 (EPSG:2154) and longitude/latitude, with no datum shift.

Uses the ellipsoidal Lambert conformal conic formulas from Snyder, *Map Projections: A Working
Manual*, USGS Professional Paper 1395 (1987), chapters 3 and 15.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexastat.functions.expressions import double_literal
from hexastat.functions.geometry import LAMBERT_93, WGS84, make_outline

# Lambert-93 projection parameters on the GRS 80 ellipsoid.
SEMI_MAJOR_AXIS_M = 6_378_137.0
FLATTENING = 1 / 298.257222101
STANDARD_PARALLELS = (44.0, 49.0)
ORIGIN_LONGITUDE, ORIGIN_LATITUDE = 3.0, 46.5
ORIGIN_X, ORIGIN_Y = 700_000.0, 6_600_000.0

# Bounding box of the projection's area of use (mainland France and Corsica), in degrees.
WEST, EAST, SOUTH, NORTH = -10, 11, 41, 52

# Geographic coordinate systems, already in degrees: WGS 84 and RGF93.
GEOGRAPHIC_SRIDS = (WGS84, 4171)

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


def _isometric_latitude(latitude_deg: float) -> float:
    sin_lat = math.sin(math.radians(latitude_deg))
    return math.atanh(sin_lat) - _E * math.atanh(_E * sin_lat)


def _parallel_radius(latitude_deg: float) -> float:
    latitude_rad = math.radians(latitude_deg)
    return (
        SEMI_MAJOR_AXIS_M
        * math.cos(latitude_rad)
        / math.sqrt(1 - _E2 * math.sin(latitude_rad) ** 2)
    )


def _compute_cone_parameters() -> tuple[float, float, float]:
    """Return the cone constant, the radius of the projected equator and the northing of the projected pole."""
    south, north = STANDARD_PARALLELS
    log_radius_ratio = math.log(_parallel_radius(south) / _parallel_radius(north))
    cone = log_radius_ratio / (_isometric_latitude(north) - _isometric_latitude(south))
    equator_radius = (
        _parallel_radius(south) / cone * math.exp(cone * _isometric_latitude(south))
    )
    return (
        cone,
        equator_radius,
        ORIGIN_Y
        + equator_radius * math.exp(-cone * _isometric_latitude(ORIGIN_LATITUDE)),
    )


_CONE, _EQUATOR, _POLE_Y = map(double_literal, _compute_cone_parameters())

# Latitude = conformal latitude + the sum of coefficient * sin(multiple * conformal latitude).
_LATITUDE_SERIES = {
    2: _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    4: 7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    6: 7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    8: 4279 * _E2**4 / 161280,
}


def to_lambert_93(longitude: str, latitude: str) -> dict[str, Column]:
    """Project to Lambert-93 `x` and `y` columns in metres; both are null outside the projection's area of use."""
    sin_lat = f"sin(radians({latitude}))"
    e = double_literal(_E)
    radius = f"{_EQUATOR} * exp(-{_CONE} * (atanh({sin_lat}) - {e} * atanh({e} * {sin_lat})))"
    angle = f"{_CONE} * radians({longitude} - {ORIGIN_LONGITUDE})"
    in_bounds = f"{longitude} BETWEEN {WEST} AND {EAST} AND {latitude} BETWEEN {SOUTH} AND {NORTH}"
    return {
        "x": F.expr(f"if({in_bounds}, {ORIGIN_X} + {radius} * sin({angle}), NULL)"),
        "y": F.expr(f"if({in_bounds}, {_POLE_Y} - {radius} * cos({angle}), NULL)"),
    }


def _longitude(vertex: str) -> str:
    return f"{ORIGIN_LONGITUDE} + degrees(atan2({vertex}.x - {ORIGIN_X}, {_POLE_Y} - {vertex}.y)) / {_CONE}"


def _conformal_latitude(vertex: str) -> str:
    return f"atan(sinh(ln({_EQUATOR} / hypot({vertex}.x - {ORIGIN_X}, {_POLE_Y} - {vertex}.y)) / {_CONE}))"


def _latitude(conformal: str) -> str:
    terms = (
        f"{double_literal(coef)} * sin({multiple} * {conformal})"
        for multiple, coef in _LATITUDE_SERIES.items()
    )
    return f"degrees({conformal} + {' + '.join(terms)})"


def _case_by_srid(srid: str, projected_expr: str, geographic_expr: str) -> str:
    return f"""
        CASE WHEN {srid} = {LAMBERT_93} THEN {projected_expr}
             WHEN {srid} IN {GEOGRAPHIC_SRIDS} THEN {geographic_expr}
             WHEN {srid} IS NOT NULL THEN raise_error(concat('Unsupported coordinate system: EPSG:', {srid}))
        END"""


def longitude_of(point_col: str) -> Column:
    """Return the longitude of a point. An unsupported SRID fails the job."""
    return F.expr(
        _case_by_srid(f"{point_col}.srid", _longitude(point_col), f"{point_col}.x")
    )


def latitude_of(point_col: str) -> Column:
    """Return the latitude of a point. An unsupported SRID fails the job."""
    return F.expr(
        _case_by_srid(
            f"{point_col}.srid",
            _latitude(_conformal_latitude(point_col)),
            f"{point_col}.y",
        )
    )


def outline_in_degrees(shape: str) -> Column:
    """Reproject an outline to longitude/latitude. An unsupported SRID fails the job."""
    conformal_ring = f"transform(r, v -> named_struct('x', {_longitude('v')}, 'y', {_conformal_latitude('v')}))"
    ring = f"transform({conformal_ring}, c -> named_struct('x', c.x, 'y', {_latitude('c.y')}))"
    polygons = f"transform({shape}.polygons, p -> transform(p, r -> {ring}))"
    return make_outline(
        _case_by_srid(f"{shape}.srid", polygons, f"{shape}.polygons"), str(WGS84)
    )


def require_lambert_93(shape: str) -> Column:
    """Return a Lambert-93 outline unchanged, for calculations in metres. Any other SRID fails the job."""
    error_expr = f"raise_error(concat('Outlines must be in Lambert-93, not EPSG:', {shape}.srid))"
    return F.expr(f"if({shape}.srid != {LAMBERT_93}, {error_expr}, {shape})")
