"""Build a typed ledger of all accounts' gifts, deduplicated to the latest version of each record.

Accounts resend a record whenever it changes, and date and amount formats vary by source system. The raw tables
keep every version as strings. The ledger is the table that analysts query.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    regexp_replace,
    struct,
    translate,
    when,
)

from almoner.functions.text import trim_to_null
from almoner.operators.reshape import union_all
from almoner.plans.accounts.inspection import ISO_DATE_PATTERN, AMOUNT_PATTERN
from almoner.plans.accounts.loading import (
    FILE_ID_COLUMN,
    RECORD_NO_COLUMN,
    AccountFiles,
    load_accounts,
)
from almoner.plans.accounts.roster import Account
from almoner.sources.tables import literal_table
from almoner.sources.warehouse import Warehouse

LEDGER_SCHEMA = "giving"
LEDGER_TABLE = "gift_ledger"

FIELDS = ("record_id", "full_name", "email", "gift_date", "amount", "status")

# Placeholder that some accounts send for a missing ID.
MISSING_ID = "NA"

MONTH_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def publish_ledger(
    warehouse: Warehouse,
    files: AccountFiles,
    accounts: Sequence[Account],
    schema: str = LEDGER_SCHEMA,
) -> DataFrame:
    """Load the accounts, overwrite the ledger with those that succeeded, and read it back from the catalog.

    The ledger is a catalog table in ``schema``, partitioned by client. If the write fails, the previous one is kept.
    """
    by_code = {account.account_code: account for account in accounts}
    results = load_accounts(warehouse, files, list(by_code))
    tables = {
        by_code[result.account_code]: warehouse.read(result.target_table)
        for result in results
        if result.loaded
    }
    catalog = warehouse.in_catalog(schema)
    catalog.replace(
        LEDGER_TABLE, gift_ledger(warehouse.spark, tables), partition_by=["client_code"]
    )
    return (
        catalog.entry(LEDGER_TABLE)
        .read()
        .selectExpr("client_code", "* EXCEPT (client_code)")
    )


def gift_ledger(spark: SparkSession, tables: Mapping[Account, DataFrame]) -> DataFrame:
    """Deduplicate the raw tables to the latest record per account and ``record_id``, with its ``version_count``.

    The latest version is the last one in the file with the highest ID. Fields are trimmed, and become null if they are
    empty or cannot be parsed. Map-side aggregation reduces a record's versions to one row per task before the shuffle.
    """
    metadata_ddl = (
        "client_code string, account_code string, file_id bigint, record_no bigint"
    )
    empty_df = literal_table(
        spark, [], ", ".join([metadata_ddl, *(f"{name} string" for name in FIELDS)])
    )
    versions = union_all(
        empty_df.limit(0),
        *(_select_ledger_fields(account, table) for account, table in tables.items()),
    )
    key_columns = ("client_code", "account_code", "record_id")
    latest_records = (
        versions.filter(col("record_id") != MISSING_ID)
        .groupBy(*key_columns)
        .agg(
            count("*").alias("version_count"),
            F.max(struct("file_id", "record_no", *FIELDS[1:])).alias("newest"),
        )
    )
    return latest_records.select(
        *key_columns,
        "version_count",
        "newest.file_id",
        "newest.full_name",
        "newest.email",
        written_date(col("newest.gift_date")).alias("gift_date"),
        written_amount(col("newest.amount")).alias("amount"),
        lower("newest.status").alias("status"),
    )


def written_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD or MM/DD/YYYY date, returning null if it is invalid."""
    iso_date = regexp_replace(text, MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")
    return when(
        iso_date.rlike(ISO_DATE_PATTERN) & ~iso_date.startswith("0000"),
        iso_date.try_cast("date"),
    )


def written_amount(text: Column) -> Column:
    """Parse an amount, ignoring dollar signs and commas.

    Returns null if the value is invalid or has more than two decimal places. Values are never rounded.
    """
    cleaned = translate(text, "$,", "")
    return when(cleaned.rlike(AMOUNT_PATTERN), cleaned.try_cast("decimal(18,2)"))


def _select_ledger_fields(account: Account, table: DataFrame) -> DataFrame:
    """Select a raw table's ledger fields. Names are matched case-sensitively, unlike Spark's column resolution."""
    fields = (
        (trim_to_null(name) if name in table.columns else lit(None)).alias(name)
        for name in FIELDS
    )
    return table.select(
        lit(account.client_code).alias("client_code"),
        lit(account.account_code).alias("account_code"),
        col(FILE_ID_COLUMN).cast("bigint").alias("file_id"),
        col(RECORD_NO_COLUMN).cast("bigint").alias("record_no"),
        *fields,
    )
