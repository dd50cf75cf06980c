"""Spherical-earth geometry. Coordinates are names of columns in degrees; lengths are in metres."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit

EARTH_RADIUS_M = 6_371_000


def is_valid_position(latitude: str, longitude: str) -> Column:
    """Check that coordinates are in range and are not the placeholder (0, 0)."""
    return expr(
        f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
        f" AND ({latitude} != 0 OR {longitude} != 0)"
    )


def distance_m(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2)"
        f" + cos(radians({latitude})) * cos(radians({other_latitude}))"
        f" * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D)))")


def to_ecef(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert coordinates to earth-centred, earth-fixed (ECEF) x, y and z columns.

    An ECEF grid has no discontinuity at the poles or the date line. The Euclidean distance between
    two points never exceeds their great-circle distance and increases monotonically with it.
    """
    axis_distance = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return {
        "x": expr(f"{axis_distance} * cos(radians({longitude}))"),
        "y": expr(f"{axis_distance} * sin(radians({longitude}))"),
        "z": expr(f"{EARTH_RADIUS_M} * sin(radians({latitude}))"),
    }


def grid_cell_id(latitude: str, longitude: str, cell_size_m: int) -> Column:
    """Return the ID of a position's cubic ECEF grid cell. Cells must be at least 7 m wide."""
    cells_per_axis = 2 * EARTH_RADIUS_M // cell_size_m + 1
    cell_id = lit(0)
    for coordinate in to_ecef(latitude, longitude).values():
        cell_id = cell_id * cells_per_axis + floor(
            (coordinate + EARTH_RADIUS_M) / cell_size_m
        )
    return cell_id
