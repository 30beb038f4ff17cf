"""Entry points for the bike-share jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.plans.stations import (
    alternatives,
    feeds,
    forecast,
    importing,
    service_levels,
    usage,
)
from almoner.plans.stations.saved_documents import DOCUMENTS_PREFIX, read_feed_folder
from almoner.sources.tables import source_scan
from almoner.sources.warehouse import Warehouse

# Default forecast start date.
FORECAST_DAY = date(2024, 12, 6)


def station_feed_import(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Import both feeds into tables, then write the status rows enriched with station attributes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = importing.feed_import(warehouse, _read_feed(spark, data_dir))
    enriched_df = importing.station_status_enriched(
        tables[feeds.STATUS], tables[feeds.INFORMATION]
    )
    return warehouse.replace(importing.ENRICHED_TABLE, enriched_df)


def station_service_levels(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    hold_seconds: int = service_levels.MAX_FORWARD_FILL_SECONDS,
) -> DataFrame:
    """Import both feeds, then write the time each station spent closed, empty, full or in service per day."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = importing.feed_import(warehouse, _read_feed(spark, data_dir))
    report_df = service_levels.compute_service_levels(
        tables[feeds.STATUS], tables[feeds.INFORMATION], hold_seconds
    )
    return warehouse.replace(service_levels.SERVICE_LEVELS_TABLE, report_df)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per station, flagging stations that appear in only one feed."""
    feed_df = _read_feed(spark, data_dir)
    return importing.build_station_directory(
        feeds.elements(feed_df, feeds.STATUS),
        feeds.elements(feed_df, feeds.INFORMATION),
    )


def station_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreadable, empty, duplicate and delayed documents for each service area and day."""
    return importing.feed_health(_read_feed(spark, data_dir))


def station_empty_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each station had no bikes available."""
    return usage.find_empty_periods(feeds.readings(_read_feed(spark, data_dir)))


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily bike arrivals and departures for each station."""
    return usage.compute_daily_flow(feeds.readings(_read_feed(spark, data_dir)))


def station_nearest_bikes(
    spark: SparkSession, data_dir: str, metres: int = alternatives.MAX_WALKING_METRES
) -> DataFrame:
    """For each station empty at the end of an hour, find the nearest station with a bike within walking distance."""
    feed_df = _read_feed(spark, data_dir)
    return alternatives.find_nearest_bikes(
        feeds.parse_status_reports(feed_df),
        feeds.elements(feed_df, feeds.INFORMATION),
        metres,
    )


def station_availability_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: date = FORECAST_DAY,
) -> DataFrame:
    """Fit each station's daily seasonality and forecast bike availability from ``since`` onwards."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return forecast.fit_and_forecast(
        warehouse, feeds.readings(_read_feed(spark, data_dir)), since
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    if data_dir.startswith(DOCUMENTS_PREFIX):
        return read_feed_folder(spark, data_dir.removeprefix(DOCUMENTS_PREFIX))
    return source_scan(spark, data_dir, "station_feed")
