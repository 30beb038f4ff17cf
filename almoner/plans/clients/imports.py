"""Import accounts for multiple clients and export their data as a single table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from almoner.functions.text import deduplicate_column_names
from almoner.operators.reshape import union_all
from almoner.plans.accounts.loading import (
    FILE_ID_COLUMN,
    RECORD_NO_COLUMN,
    AccountFiles,
    AccountLoadResult,
    load_accounts,
)
from almoner.plans.accounts.roster import Account
from almoner.sources.tables import literal_table
from almoner.sources.warehouse import WRITE_COLUMN, Warehouse

STAGING_TABLE = "staging.client_records"
EXPORT_TABLE = "exports.client_records"

# The fields that the downstream warehouse reads from the export.
EXPORT_FIELDS = (
    "record_id",
    "full_name",
    "email",
    "zip",
    "gift_date",
    "amount",
    "status",
)
TAG_SCHEMA = "client_code string, account_code string, file_id bigint"

REPORT_SCHEMA = (
    "client_code string, account_count bigint, failed_accounts array<string>, succeeded boolean, "
    "files_loaded bigint, rows_loaded bigint"
)


class IncompleteImportError(RuntimeError):
    """Raised when an import fails or there are no accounts to import. Nothing is staged or exported."""


def run_imports(
    warehouse: Warehouse, files: AccountFiles, accounts: Sequence[Account]
) -> DataFrame:
    """Load the accounts in a single pass over the files and return a load summary per client."""
    results_by_client = defaultdict(list)
    for account, result in _load_client_accounts(warehouse, files, accounts).items():
        results_by_client[account.client_code].append(result)
    report = (
        {
            "client_code": client,
            "account_count": len(results),
            "failed_accounts": sorted(
                result.account_code for result in results if not result.loaded
            ),
            "succeeded": all(result.loaded for result in results),
            "files_loaded": sum(
                result.file_count for result in results if result.loaded
            ),
            "rows_loaded": sum(result.row_count for result in results if result.loaded),
        }
        for client, results in results_by_client.items()
    )
    return literal_table(warehouse.spark, report, REPORT_SCHEMA)


def import_and_export(
    warehouse: Warehouse, files: AccountFiles, accounts: Sequence[Account]
) -> DataFrame:
    """Load the accounts, stage them as one table if all succeed, and return the new export."""
    results = _load_client_accounts(warehouse, files, accounts)
    failed_accounts = [
        f"{result.account_code} ({result.status})"
        for result in results.values()
        if not result.loaded
    ]
    if failed_accounts or not results:
        raise IncompleteImportError(
            f"Accounts not loaded: {', '.join(failed_accounts) or 'none is listed'}"
        )
    tables = {
        account: warehouse.read(result.target_table)
        for account, result in results.items()
    }
    return export_table(
        warehouse, warehouse.replace(STAGING_TABLE, consolidate_clients(tables))
    )


def consolidate_clients(tables: Mapping[Account, DataFrame]) -> DataFrame:
    """Union raw account tables by exact column name, and tag each row with its client, account and file."""
    fields = list(
        dict.fromkeys(name for table in tables.values() for name in table.columns)
    )
    reserved_columns = ("client_code", "account_code", "file_id", WRITE_COLUMN)
    column_mapping = dict(
        zip(fields, deduplicate_column_names(fields, reserved_columns))
    )
    tagged_tables = (
        table.toDF(*(column_mapping[name] for name in table.columns)).select(
            lit(account.client_code).alias("client_code"),
            lit(account.account_code).alias("account_code"),
            expr(f"bigint({FILE_ID_COLUMN}) AS file_id"),
            "*",
        )
        for account, table in tables.items()
    )
    return union_all(*tagged_tables).drop(FILE_ID_COLUMN, RECORD_NO_COLUMN)


def export_table(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Overwrite the export with Parquet partitioned by client, then read it back and return it."""
    return warehouse.replace(EXPORT_TABLE, staged, partition_by=["client_code"])


def select_export_fields(export: DataFrame) -> DataFrame:
    """Select the columns that the downstream warehouse reads, filling missing ones with null."""
    fields = (
        name if name in export.columns else f"string(NULL) AS {name}"
        for name in EXPORT_FIELDS
    )
    return export.selectExpr("client_code", "account_code", "file_id", *fields)


def _load_client_accounts(
    warehouse: Warehouse, files: AccountFiles, accounts: Sequence[Account]
) -> dict[Account, AccountLoadResult]:
    accounts_by_code = {account.account_code: account for account in accounts}
    results = load_accounts(warehouse, files, list(accounts_by_code))
    return {accounts_by_code[result.account_code]: result for result in results}
