"""Geospatial distance joins that use a grid index to avoid comparing distant points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    explode,
    floor,
    radians,
    sequence,
    sin,
    sqrt,
    when,
)

from almoner.operators.skew import salted_join

EARTH_RADIUS_M = 6_371_000

# Tolerance that keeps rounding errors from dropping points on a grid cell boundary.
EDGE_MARGIN_M = 0.001


def great_circle_metres(start: Column, end: Column) -> Column:
    """Compute the haversine distance between two points, each a struct of ``lat`` and ``lon`` in degrees."""
    lat_term, lon_term = (
        sin(radians(end[field] - start[field]) / 2) ** 2 for field in ("lat", "lon")
    )
    haversine = (
        lat_term + cos(radians(start["lat"])) * cos(radians(end["lat"])) * lon_term
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def join_within_distance(
    origins: DataFrame,
    destinations: DataFrame,
    on: Sequence[str],
    max_distance_m: float,
) -> DataFrame:
    """Join each ``origin`` to every ``destination`` within ``max_distance_m`` that has the same ``on`` columns.

    Space is divided into a 3D grid of cells as wide as the search diameter. Each destination falls in one cell, and
    each origin is replicated to the roughly eight cells its search area overlaps. Unlike a lat/lon grid, this needs
    no special handling at the poles or the antimeridian. The join is salted to spread dense cells across tasks.
    The result has the columns of both sides plus ``distance_m``.
    """
    radius = max_distance_m + EDGE_MARGIN_M
    origin_coords = _to_cartesian(col("origin"))
    destination_coords = _to_cartesian(col("destination"))
    for axis, coordinate in origin_coords.items():
        min_cell, max_cell = (
            floor((coordinate + offset) / (2 * radius)) for offset in (-radius, radius)
        )
        origins = origins.withColumn(axis, explode(sequence(min_cell, max_cell)))
        destinations = destinations.withColumn(
            axis, floor(destination_coords[axis] / (2 * radius))
        )
    candidate_pairs = salted_join(origins, destinations, [*on, *origin_coords]).drop(
        *origin_coords
    )
    distance = great_circle_metres(col("origin"), col("destination"))
    return candidate_pairs.withColumn("distance_m", distance).filter(
        col("distance_m") <= max_distance_m
    )


def _to_cartesian(point: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates in metres."""
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    unit_vector = {"_x": cos(lat) * cos(lon), "_y": cos(lat) * sin(lon), "_z": sin(lat)}
    return {axis: EARTH_RADIUS_M * component for axis, component in unit_vector.items()}
