"""Daily service levels: the time each station spent closed, empty, full or in service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from almoner.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from almoner.operators.reshape import latest_per_key
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.plans.stations.feeds import (
    ARRIVAL_ORDER,
    READING_KEY,
    VALID_REPORT_CONDITION,
)
from almoner.plans.stations.importing import FEED_SCHEMA, get_latest_attributes

SERVICE_LEVELS_TABLE = f"{FEED_SCHEMA}.station_service_levels"

# A station's state is unknown after this long without a reading.
MAX_FORWARD_FILL_SECONDS = 2 * SECONDS_PER_HOUR

# Evaluated in order: the first matching condition determines a reading's state.
STATE_CONDITIONS = {
    "closed": "is_renting = 0",
    "empty": "num_bikes_available = 0",
    "full": "num_docks_available = 0",
    "ok": "true",
}


def compute_service_levels(
    status_df: DataFrame,
    information_df: DataFrame,
    hold_seconds: int = MAX_FORWARD_FILL_SECONDS,
) -> DataFrame:
    """Compute seconds per state and ``avg_fill`` for each station and UTC day with a known state.

    ``avg_fill`` is the time-weighted mean bike count divided by the latest capacity, or null unless capacity is positive.
    """
    state = expr(
        f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in STATE_CONDITIONS.items())} END"
    )
    state_durations = (
        F.sum(when(state == name, col("seconds")).otherwise(0)).alias(f"{name}_seconds")
        for name in STATE_CONDITIONS
    )
    mean_bikes = expr("sum(seconds * num_bikes_available) / sum(seconds) AS mean_bikes")
    daily_df = (
        compute_reading_durations(status_df, hold_seconds)
        .groupBy("station_id", "service_date")
        .agg(*state_durations, mean_bikes)
    )
    capacities_df = get_latest_attributes(information_df, "capacity")
    joined_df = salted_join(
        daily_df,
        capacities_df,
        ["station_id"],
        "left",
        find_hot_keys(status_df, ["station_id"]),
    )
    avg_fill = expr("IF(capacity > 0, mean_bikes / capacity, NULL)")
    return joined_df.withColumn("avg_fill", avg_fill).drop("mean_bikes", "capacity")


def compute_reading_durations(
    status_df: DataFrame, hold_seconds: int = MAX_FORWARD_FILL_SECONDS
) -> DataFrame:
    """Return one row per reading and ``service_date``, with the ``seconds`` the reading is in effect that day.

    A reading is forward-filled until the station's next reading, for at most ``hold_seconds``. It is exploded to every
    day it could overlap, so days are processed independently and a window partition has at most one row per second.
    """
    if hold_seconds < 1:
        raise ValueError("A reading must hold for at least a second.")
    readings_df = latest_per_key(
        status_df.filter(VALID_REPORT_CONDITION).drop("last_updated"),
        READING_KEY,
        ARRIVAL_ORDER,
    )
    second_of_day = col("last_reported") % SECONDS_PER_DAY
    day_offset = explode(
        sequence(lit(0), floor((second_of_day + hold_seconds - 1) / SECONDS_PER_DAY))
    )
    # Timestamps outside the supported date range yield a null date.
    service_date = expr(
        f"date_from_unix_date(try_cast(last_reported DIV {SECONDS_PER_DAY} + ahead AS int))"
    )
    exploded_df = readings_df.withColumn("ahead", day_offset).withColumns(
        {
            "service_date": service_date,
            "begins": second_of_day - col("ahead") * SECONDS_PER_DAY,
        }
    )
    next_start = lead("begins").over(
        Window.partitionBy("station_id", "service_date").orderBy("begins")
    )
    interval_end = least(next_start, col("begins") + hold_seconds, lit(SECONDS_PER_DAY))
    durations_df = exploded_df.filter("service_date IS NOT NULL").withColumn(
        "seconds", interval_end - greatest("begins", lit(0))
    )
    return durations_df.filter("seconds > 0").drop("ahead", "begins")
