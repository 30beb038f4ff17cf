"""Station usage metrics derived from consecutive readings.

A station has at most one reading per second, so partitioning its history by day bounds the size of every window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, max_by, min_by

from almoner.functions.clock import SECONDS_PER_DAY, epoch_date
from almoner.operators.runs import collapse_runs


def find_empty_periods(readings_df: DataFrame) -> DataFrame:
    """Return the periods from a station's first empty reading to its next non-empty reading."""
    states_df = readings_df.selectExpr(
        "station_id", "last_reported", "bikes = 0 AS is_empty"
    )
    epoch_day = expr(f"last_reported DIV {SECONDS_PER_DAY}")
    runs_df = collapse_runs(
        states_df, ["station_id"], "last_reported", ["is_empty"], block=epoch_day
    )
    return runs_df.filter("is_empty").selectExpr(
        "station_id",
        "last_reported AS started_at",
        "run_end AS ended_at",
        "run_end - last_reported AS duration_seconds",
        "run_rows AS reading_count",
    )


def compute_daily_flow(readings_df: DataFrame) -> DataFrame:
    """Estimate each station's daily bike arrivals and departures from the changes between readings."""
    daily_window = Window.partitionBy("station_id", "report_date").orderBy(
        "last_reported"
    )
    daily_df = (
        readings_df.withColumn("report_date", epoch_date(col("last_reported")))
        .withColumn("change", col("bikes") - lag("bikes").over(daily_window))
        .groupBy("station_id", "report_date")
        .agg(
            count("*").alias("reading_count"),
            expr("sum(greatest(change, 0)) AS arrived"),
            expr("sum(greatest(-change, 0)) AS departed"),
            F.min("bikes").alias("min_bikes"),
            F.max("bikes").alias("max_bikes"),
            min_by("bikes", "last_reported").alias("opening"),
            max_by("bikes", "last_reported").alias("closing"),
        )
    )
    previous_closing = lag("closing").over(
        Window.partitionBy("station_id").orderBy("report_date")
    )
    return daily_df.withColumn(
        "overnight", col("opening") - previous_closing
    ).selectExpr(
        "station_id",
        "report_date",
        "reading_count",
        "arrived + greatest(overnight, 0) AS bikes_in",
        "departed + greatest(-overnight, 0) AS bikes_out",
        "min_bikes",
        "max_bikes",
    )
