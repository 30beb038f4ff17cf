"""Find stations with available bikes within walking distance of an empty station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from almoner.functions.giving import zero_if_null
from almoner.operators.proximity import join_within_distance
from almoner.operators.reshape import latest_per_key
from almoner.operators.skew import salted_join
from almoner.plans.stations.feeds import ARRIVAL_ORDER
from almoner.plans.stations.importing import LATEST_INFORMATION_ORDER
from almoner.sources.scratch import materialize

MAX_WALKING_METRES = 1000
STATION_HOUR_KEY = ("station_id", "hour_start")


def get_hourly_states(reports: DataFrame) -> DataFrame:
    """Return ``bikes`` and ``is_renting`` from the latest report per station and hour, for hours with reports."""
    order_columns = ("last_reported", *ARRIVAL_ORDER)
    hour_expr = "last_reported - last_reported % 3600 AS hour_start"
    reports_with_hour = reports.selectExpr(
        "station_id",
        hour_expr,
        *order_columns,
        "num_bikes_available AS bikes",
        "is_renting"
    )
    return latest_per_key(reports_with_hour, STATION_HOUR_KEY, order_columns).drop(
        *order_columns
    )


def get_station_locations(information: DataFrame) -> DataFrame:
    """Return each station's latest coordinates as ``place`` if they are valid, with no fallback to older records."""
    locations = information.select(
        "station_id", *LATEST_INFORMATION_ORDER, "lat", "lon"
    )
    latest_locations = latest_per_key(
        locations, ["station_id"], LATEST_INFORMATION_ORDER
    )
    return latest_locations.filter("abs(lat) <= 90 AND abs(lon) <= 180").selectExpr(
        "station_id", "struct(lat, lon) AS place"
    )


def find_nearest_bikes(
    reports: DataFrame, information: DataFrame, radius_m: int = MAX_WALKING_METRES
) -> DataFrame:
    """For each station-hour that ends empty, count stations with rentable bikes in ``radius_m`` and find the nearest.

    Ties go to the lowest station ID. A station without a location has no alternatives and is never offered as one.
    Co-located stations are grouped before the search, so a placeholder location shared by thousands adds no cost.
    """
    # Reports are deduplicated to one row per station and hour, so this join has no hot key.
    states = materialize(
        get_hourly_states(reports).join(
            get_station_locations(information), "station_id", "left"
        )
    )
    empty_stations = states.filter("bikes = 0").selectExpr(
        *STATION_HOUR_KEY, "place AS origin"
    )
    destinations = (
        states.filter("bikes > 0 AND is_renting = 1 AND place IS NOT NULL")
        .groupBy("hour_start", col("place").alias("destination"))
        .agg(
            count("*").alias("stations"),
            F.min("station_id").alias("nearest_station_id"),
        )
    )
    join_keys = ["hour_start", "origin"]
    alternatives = (
        join_within_distance(
            empty_stations.select(join_keys).dropna().distinct(),
            destinations,
            ["hour_start"],
            radius_m,
        )
        .groupBy(join_keys)
        .agg(
            F.sum("stations").alias("stations"),
            F.min(struct("distance_m", "nearest_station_id")).alias("best"),
        )
    )
    return salted_join(empty_stations, alternatives, join_keys, "left").select(
        *STATION_HOUR_KEY,
        zero_if_null("stations").alias("alternative_count"),
        "best.nearest_station_id",
        "best.distance_m"
    )
