"""Entry points for the cross-client jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from almoner.plans.accounts.loading import resolve_input_files
from almoner.plans.accounts.roster import read_accounts
from almoner.plans.clients import imports, sync
from almoner.sources.tables import literal_table, source_scan
from almoner.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def client_imports_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    client: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Run imports for all clients, or only for ``client``, and report which succeeded."""
    accounts = [
        account
        for account in read_accounts(spark, data_dir)
        if client in (None, account.client_code)
    ]
    if client is not None and not accounts:
        raise ValueError(f"The roster has no client {client!r}.")
    files = resolve_input_files(spark, data_dir, drop_folder)
    return imports.run_imports(warehouse or Warehouse.scratch(spark), files, accounts)


def client_warehouse_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Import, union and export the accounts flagged for export. Return no rows if any import fails."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = resolve_input_files(spark, data_dir, drop_folder)
    accounts = [
        account for account in read_accounts(spark, data_dir) if account.exported
    ]
    try:
        export = imports.import_and_export(warehouse, files, accounts)
    except imports.IncompleteImportError as error:
        logger.error("The previous export was kept. %s", error)
        export = literal_table(spark, [], imports.TAG_SCHEMA)
    return imports.select_export_fields(export)


def client_data_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge newly synced inserts, updates and deletes into the current table, and return its active records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sync.sync_changes(warehouse, data_dir, batches)
    return sync.read_active_records(warehouse)


def client_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the synced changes for point-in-time lookups."""
    return sync.build_version_history(source_scan(spark, data_dir, "client_records"))


def client_month_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each client's month-end active record counts and amounts, including late-arriving changes."""
    return sync.month_end_totals(client_record_history(spark, data_dir))
