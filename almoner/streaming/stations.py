"""Live station metrics from a stream of fetched feed documents. Malformed documents are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from almoner.functions.clock import SECONDS_PER_HOUR, from_epoch_seconds
from almoner.operators import incremental
from almoner.operators.reshape import latest_per_key
from almoner.plans.stations.feeds import ARRIVAL_ORDER, parse_status_reports
from almoner.sources.warehouse import Warehouse
from almoner.streaming.runner import batch_writer, upsert_writer

BOARD_TABLE = "live.station_board"
WINDOWS_TABLE = "live.station_availability"

WINDOW_SECONDS = 6 * SECONDS_PER_HOUR
WINDOW_KEY = ("station_id", "window_start")
READING_FIELDS = ("last_reported", *ARRIVAL_ORDER, "num_bikes_available")


def board_writer(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Build a writer that tracks each station's latest report in streaming state and upserts each batch's stations."""
    latest_reports = latest_per_key(
        parse_status_reports(feed), ["station_id"], ["last_reported", *ARRIVAL_ORDER]
    )
    station_status = latest_reports.selectExpr(
        "station_id",
        "fetch_id",
        "last_reported",
        "num_bikes_available",
        "num_docks_available",
        """CASE WHEN is_renting = 0 THEN 'closed'
                WHEN num_bikes_available = 0 THEN 'empty'
                WHEN num_docks_available = 0 THEN 'full'
                ELSE 'ok' END AS availability""",
    )
    return upsert_writer(warehouse, BOARD_TABLE, station_status, ["station_id"])


def availability_writer(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Build a writer that aggregates each station's readings into six-hour tumbling windows by report time.

    A later fetch can correct a reading, which a running sum cannot retract. Each window therefore stores its
    ``readings``, at most one per second, and is recomputed from them whenever a batch updates it.
    """
    start = from_epoch_seconds(
        expr(f"last_reported - last_reported % {WINDOW_SECONDS}")
    ).alias("window_start")
    reports = parse_status_reports(feed).select(
        "station_id", start, array(struct(*READING_FIELDS)).alias("readings")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incremental.merge(
            warehouse, WINDOWS_TABLE, batch_df, WINDOW_KEY, _summarise_windows, batch_id
        )

    return batch_writer(warehouse, WINDOWS_TABLE, reports, write_batch)


def _summarise_windows(windows: DataFrame) -> DataFrame:
    reports = windows.select(*WINDOW_KEY, inline("readings"))
    readings = latest_per_key(reports, [*WINDOW_KEY, "last_reported"], ARRIVAL_ORDER)
    return readings.groupBy(*WINDOW_KEY).agg(
        count("*").alias("reading_count"),
        count_if(col("num_bikes_available") == 0).alias("empty_readings"),
        avg("num_bikes_available").alias("avg_bikes"),
        collect_list(struct(*READING_FIELDS)).alias("readings"),
    )
