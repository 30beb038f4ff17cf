"""Streaming job entry points. Each job processes all available data, stops, and returns its output table.

When rerun on the same warehouse, a job resumes from its checkpoint. A table's backlog is split into ``batches``
micro-batches, while a folder's backlog is split only by ``MAX_FILES_PER_BATCH``.
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.plans.accounts.roster import read_account_codes
from almoner.plans.crm.staging import stage_campaign_members, stage_opportunities
from almoner.plans.stations.feeds import STATUS
from almoner.plans.stations.saved_documents import DOCUMENTS_PREFIX, feed_folder_stream
from almoner.sources.drop_folder import DropFolder
from almoner.sources.warehouse import Warehouse
from almoner.streaming import accounts, clients, gifts, stations
from almoner.streaming.runner import (
    DEFAULT_BATCHES,
    MAX_FILES_PER_BATCH,
    run_available_now,
    table_stream,
)


def stream_donor_tiers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Keep every donor's lifetime giving and tier up to date as gifts stream in."""
    warehouse = warehouse or Warehouse.scratch(spark)
    opportunities = stage_opportunities(
        table_stream(warehouse, data_dir, "crm_opportunity", batches)
    )
    run_available_now(spark, gifts.donor_tiers_writer(warehouse, opportunities))
    return warehouse.read(gifts.DONOR_TIERS_TABLE)


def stream_campaign_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each campaign's daily direct revenue, handling late and duplicate gifts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    opportunities = stage_opportunities(
        table_stream(warehouse, data_dir, "crm_opportunity", batches)
    )
    run_available_now(spark, gifts.daily_revenue_writer(warehouse, opportunities))
    return warehouse.read(gifts.DAILY_REVENUE_TABLE)


def stream_response_conversions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join streaming campaign responses to the gifts that follow within 30 days."""
    warehouse = warehouse or Warehouse.scratch(spark)
    members = stage_campaign_members(
        table_stream(warehouse, data_dir, "crm_campaign_member", batches)
    )
    opportunities = stage_opportunities(
        table_stream(warehouse, data_dir, "crm_opportunity", batches)
    )
    run_available_now(
        spark, gifts.conversions_writer(warehouse, members, opportunities)
    )
    return warehouse.read(gifts.CONVERSIONS_TABLE)


def stream_account_file_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_BATCHES,
    drop_folder: str | None = None,
) -> DataFrame:
    """Ingest account files as they land, rejecting malformed files and skipping duplicates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    codes = read_account_codes(spark, data_dir)
    if drop_folder:
        writer = accounts.folder_ingest_writer(
            warehouse, DropFolder(spark, drop_folder), codes
        )
    else:
        writer = accounts.ingest_writer(
            warehouse, table_stream(warehouse, data_dir, "landed_files", batches), codes
        )
    run_available_now(spark, writer)
    return accounts.ingest_summary(warehouse)


def stream_client_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each client's record counts and amounts by status, handling updates and deletes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    changes = table_stream(warehouse, data_dir, "client_records", batches)
    run_available_now(spark, clients.totals_writer(warehouse, changes))
    return warehouse.read(clients.TOTALS_TABLE)


def stream_station_latest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a table of the latest status for each station."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = _status_stream(warehouse, data_dir, batches)
    run_available_now(spark, stations.board_writer(warehouse, feed))
    return warehouse.read(stations.BOARD_TABLE)


def stream_station_availability(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Aggregate each station's bike availability from the streaming feed into six-hour windows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = _status_stream(warehouse, data_dir, batches)
    run_available_now(spark, stations.availability_writer(warehouse, feed))
    return warehouse.read(stations.WINDOWS_TABLE).drop("readings")


def _status_stream(warehouse: Warehouse, data_dir: str, batches: int) -> DataFrame:
    if data_dir.startswith(DOCUMENTS_PREFIX):
        folder = data_dir.removeprefix(DOCUMENTS_PREFIX)
        return feed_folder_stream(
            warehouse.spark, folder, [STATUS], MAX_FILES_PER_BATCH
        )
    return table_stream(warehouse, data_dir, "station_feed", batches)
