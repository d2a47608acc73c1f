"""Earth-centred Cartesian coordinates in metres, which avoid special cases at the poles and the antimeridian."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def position() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to Cartesian `x`, `y` and `z` columns."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_M * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_M * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def great_circle_metres(deltas: Sequence[Column]) -> Column:
    """Return the great-circle distance between two points, in whole metres, from their per-axis `deltas`."""
    chord = sqrt(sum(delta * delta for delta in deltas))
    arc = 2 * EARTH_RADIUS_M * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(arc + 0.5)


def grid_cell(cell_size_m: float) -> Column:
    """Return the 3D grid cell that contains the row's position."""
    return struct(*[floor(col(axis) / cell_size_m).alias(axis) for axis in AXES])
