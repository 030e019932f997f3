"""Great-circle distances using 3D Cartesian coordinates.

Chord length between two points on a sphere increases monotonically with arc length. Spatial operators can
therefore use Euclidean distance in metres, with no special cases at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexastat.functions.expressions import double_literal

EARTH_RADIUS_M = 6_371_008.8
CARTESIAN_AXES = ("space_x", "space_y", "space_z")

HAS_VALID_COORDINATES = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"

_RADIUS = double_literal(EARTH_RADIUS_M)


def to_cartesian(
    longitude: str = "longitude", latitude: str = "latitude"
) -> dict[str, Column]:
    """Convert longitude/latitude to Earth-centred coordinates in metres, keyed by `CARTESIAN_AXES`."""
    parallel_radius = f"{_RADIUS} * cos(radians({latitude}))"
    coordinates = (
        f"{parallel_radius} * cos(radians({longitude}))",
        f"{parallel_radius} * sin(radians({longitude}))",
        f"{_RADIUS} * sin(radians({latitude}))",
    )
    return {
        axis: F.expr(coordinate)
        for axis, coordinate in zip(CARTESIAN_AXES, coordinates)
    }


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord: str) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    sin_half_angle = f"{chord} / (2 * {_RADIUS})"
    return F.expr(
        f"2 * {_RADIUS} * asin(if({sin_half_angle} > 1, 1D, {sin_half_angle}))"
    )
