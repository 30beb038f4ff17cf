"""Rebuild client records from change data capture (CDC) events that may be late, duplicated or out of order.

Conflicts resolve to the latest ``updated_at``, then the highest ``change_id``. Deletes are retained as
tombstones, so that an older, late-arriving change cannot restore a deleted record.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last_day, lit, struct, when

from almoner.functions.clock import epoch_hour
from almoner.functions.giving import to_money, money_sum
from almoner.operators.reshape import latest_per_key, union_all
from almoner.operators.runs import collapse_runs
from almoner.session import run_concurrently
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Warehouse
from almoner.streaming.merges import TimedMerge

CURRENT_TABLE = "clients.current_records"
QUARANTINE_TABLE = "quarantine.client_changes"

RECORD_KEY = ("client_code", "record_id")
VERSION_ORDER = ("updated_at", "change_id")
RECORD_FIELDS = ("amount", "status", "is_deleted")


def sync_changes(warehouse: Warehouse, data_dir: str, num_batches: int) -> None:
    """Merge all changes received since the last completed batch, in ``synced_at`` order."""
    merge = TimedMerge(
        warehouse,
        [CURRENT_TABLE, QUARANTINE_TABLE],
        merge_batch,
        "synced_at",
        num_batches,
    )
    merge.catch_up(data_dir, "client_records")


def merge_batch(warehouse: Warehouse, changes: DataFrame, batch: int) -> None:
    """Upsert a batch of changes and quarantine those without a record id. Idempotent per batch number."""

    def upsert_records() -> None:
        if not warehouse.has_batch(CURRENT_TABLE, batch):
            updates = get_record_updates(warehouse, CURRENT_TABLE, changes)
            warehouse.upsert(
                CURRENT_TABLE, updates.select(*RECORD_KEY, "after.*"), RECORD_KEY, batch
            )

    def quarantine_null_keys() -> None:
        warehouse.append(QUARANTINE_TABLE, changes.filter("record_id IS NULL"), batch)

    run_concurrently(warehouse.spark, upsert_records, quarantine_null_keys)


def get_record_updates(
    warehouse: Warehouse, table: str, changes: DataFrame
) -> DataFrame:
    """Return the ``before`` and ``after`` state of each record that ``changes`` inserts, updates or deletes."""
    incoming = changes.filter("record_id IS NOT NULL").select(
        *RECORD_KEY, *VERSION_ORDER, *RECORD_FIELDS
    )
    existing = incoming.limit(0)
    if warehouse.exists(table):
        # Materialize for accurate size stats: a small batch is broadcast and only matching stored rows are shuffled.
        incoming = materialize(latest_per_key(incoming, RECORD_KEY, VERSION_ORDER))
        existing = warehouse.read(table, keys=incoming)
    change = struct(*VERSION_ORDER, *RECORD_FIELDS)
    records = (
        union_all(incoming, existing.withColumn("is_stored", lit(True)))
        .groupBy(*RECORD_KEY)
        .agg(
            F.max(when(col("is_stored"), change)).alias("before"),
            F.max(change).alias("after"),
        )
    )
    return records.filter("before IS DISTINCT FROM after")


def read_active_records(warehouse: Warehouse) -> DataFrame:
    """Return the current records, excluding tombstones."""
    active_records = warehouse.read(CURRENT_TABLE).filter("is_deleted IS NOT TRUE")
    return active_records.select(
        *RECORD_KEY, "change_id", "amount", "status", "updated_at"
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a validity interval per version. No-op changes create no new version."""
    valid_changes = changes.dropna(subset=["record_id", "updated_at"]).selectExpr(
        *RECORD_KEY,
        *VERSION_ORDER,
        "amount",
        "status",
        "is_deleted IS TRUE AS is_deleted"
    )
    deduplicated = latest_per_key(
        valid_changes, [*RECORD_KEY, "updated_at"], ["change_id"]
    )
    versions = collapse_runs(
        deduplicated,
        RECORD_KEY,
        "updated_at",
        RECORD_FIELDS,
        block=epoch_hour("updated_at"),
    )
    return versions.filter("NOT is_deleted").selectExpr(
        *RECORD_KEY,
        "updated_at AS valid_from",
        "run_end AS valid_to",
        "change_id",
        "amount",
        "status"
    )


def month_end_totals(versions: DataFrame) -> DataFrame:
    """Compute each client's month-end active record count and amount for months where a version starts or ends.

    Each version emits a positive delta at ``valid_from`` and a negative one at ``valid_to``. A running sum of
    the deltas avoids exploding versions across the months in between.
    """
    events = versions.selectExpr(
        "client_code",
        "amount",
        "stack(2, valid_from, 1, valid_to, -1) AS (moment, sign)",
    )
    monthly_deltas = (
        events.filter("moment IS NOT NULL")
        .groupBy("client_code", last_day("moment").alias("month_end"))
        .agg(
            F.sum("sign").alias("record_change"),
            money_sum(expr("sign * amount")).alias("amount_change"),
        )
    )
    running_window = Window.partitionBy("client_code").orderBy("month_end")
    return monthly_deltas.withColumns(
        {
            "record_count": F.sum("record_change").over(running_window),
            "total_amount": to_money(F.sum("amount_change").over(running_window)),
        }
    )
