"""Live client totals computed from a change data capture (CDC) stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, trim
from pyspark.sql.streaming import DataStreamWriter

from almoner.functions.giving import to_money, money_sum
from almoner.operators.incremental import read_table_or_empty
from almoner.plans.clients.sync import RECORD_KEY, get_record_updates
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Warehouse
from almoner.streaming.runner import batch_writer

TOTALS_TABLE = "live.client_totals"
RECORDS_TABLE = "live.client_records"


def totals_writer(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Build a writer that maintains record counts and amounts by client and status, handling updates and deletes.

    A changed record is subtracted from its old total and added to its new one. Totals are written before
    records, so a batch that fails between the two writes still reads the old records on retry.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(get_record_updates(warehouse, RECORDS_TABLE, batch_df))
        if not warehouse.has_batch(TOTALS_TABLE, batch_id):
            warehouse.replace(
                TOTALS_TABLE,
                _compute_updated_totals(warehouse, updates),
                batch=batch_id,
            )
        warehouse.upsert(
            RECORDS_TABLE, updates.select(*RECORD_KEY, "after.*"), RECORD_KEY, batch_id
        )

    return batch_writer(warehouse, RECORDS_TABLE, changes, write_batch)


def _compute_updated_totals(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    signed_records = updates.selectExpr(
        "client_code", "stack(2, -1L, before, 1L, after) AS (sign, record)"
    )
    deltas = signed_records.filter(
        "record IS NOT NULL AND record.is_deleted IS NOT TRUE"
    ).select(
        "client_code",
        lower(trim("record.status")).alias("status"),
        col("sign").alias("record_count"),
        to_money(expr("sign * record.amount")).alias("total_amount"),
    )
    totals = (
        deltas.unionByName(read_table_or_empty(warehouse, TOTALS_TABLE, deltas))
        .groupBy("client_code", "status")
        .agg(
            F.sum("record_count").alias("record_count"),
            money_sum("total_amount").alias("total_amount"),
        )
    )
    return totals.filter("record_count > 0")
