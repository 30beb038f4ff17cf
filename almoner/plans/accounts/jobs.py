"""Entry points for the account file ingestion jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.plans.accounts import inspection, ledger, loading, roster
from almoner.sources.drop_folder import DropFolder, read_drop_folder
from almoner.sources.scratch import create_scratch_schema
from almoner.sources.tables import source_scan
from almoner.sources.warehouse import Warehouse


def drop_folder_scan(
    spark: SparkSession, data_dir: str, pattern: str = ""
) -> DataFrame:
    """Read a drop folder as the ``landed_files`` table that the other jobs consume.

    Only files whose name contains a match for ``pattern`` are opened. The load jobs can also read the folder directly.
    """
    return read_drop_folder(spark, data_dir, pattern)


def account_file_import(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    accounts: Sequence[str] | None = None,
    load_id: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Load the files of the given accounts (all by default) into raw tables, and report each account's result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = loading.resolve_input_files(spark, data_dir, drop_folder)
    codes = roster.read_account_codes(spark, data_dir) if accounts is None else accounts
    return loading.build_load_report(
        spark, loading.load_accounts(warehouse, files, codes, load_id)
    )


def account_load_log(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    load_id: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Load every account, and return the rows that this load appended to the audit log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = loading.resolve_input_files(spark, data_dir, drop_folder)
    load = loading.AccountLoad.start(
        warehouse, files, roster.read_account_codes(spark, data_dir), load_id
    )
    load.finish()
    return load.log_rows()


def gift_ledger_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load every account, and publish the latest version of each gift record as a typed catalog table.

    The table is ``gift_ledger`` in ``schema``, which defaults to ``giving``. With a scratch warehouse it defaults to a
    scratch schema, so that a trial run does not overwrite a production ledger.
    """
    schema = schema or (
        ledger.LEDGER_SCHEMA
        if warehouse
        else create_scratch_schema(spark, ledger.LEDGER_SCHEMA)
    )
    files = loading.resolve_input_files(spark, data_dir, drop_folder)
    accounts = roster.read_accounts(spark, data_dir)
    return ledger.publish_ledger(
        warehouse or Warehouse.scratch(spark), files, accounts, schema
    )


def account_file_selection(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Report which accounts match each landed file, exposing unmatched files and ambiguous matches."""
    files = (
        DropFolder(spark, drop_folder).contents()
        if drop_folder
        else _files(spark, data_dir)
    )
    return roster.build_file_match_report(
        files, roster.read_account_codes(spark, data_dir)
    )


def account_csv_values(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Read every field of every well-formed account file as a raw string."""
    return inspection.extract_field_values(
        loading.resolve_input_files(spark, data_dir, drop_folder)
    )


def csv_bad_line_report(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """List every malformed record in the account files, so that the sender can fix it."""
    if drop_folder:
        return inspection.find_malformed_folder_records(DropFolder(spark, drop_folder))
    return inspection.find_malformed_records(_files(spark, data_dir))


def account_value_checks(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Count each account's IDs, emails, dates and amounts that load as strings but fail validation."""
    files = loading.resolve_input_files(spark, data_dir, drop_folder)
    return inspection.count_invalid_values(
        files, roster.read_account_codes(spark, data_dir)
    )


def account_schema_drift(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Report header changes between each account's consecutive files."""
    files = loading.resolve_input_files(spark, data_dir, drop_folder)
    return inspection.detect_header_changes(
        files, roster.read_account_codes(spark, data_dir)
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_scan(spark, data_dir, "landed_files")
