"""Incremental merges into warehouse tables, with write cost proportional to the size of the change."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from almoner.operators.reshape import union_all
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Warehouse


def read_table_or_empty(
    warehouse: Warehouse, table: str, template_df: DataFrame
) -> DataFrame:
    """Read a table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
    return warehouse.read(table) if warehouse.exists(table) else template_df.limit(0)


def filter_new_rows(df: DataFrame, history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``history``, using null-safe equality. Keys must be unique on both sides.

    The history is first filtered to the keys in ``df``. If those can be broadcast, it is scanned without a shuffle.
    """
    df = materialize(df).withColumn("_key", struct(*key))
    existing_keys = history.select(struct(*key).alias("_key")).join(df, "_key", "semi")
    return df.join(existing_keys, "_key", "anti").drop("_key")


def merge(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Upsert ``changes`` into a table, skipping batches that were already applied. Other rows are not rewritten.

    ``combine`` reduces rows with non-null keys to one table row per key. It is applied first to the changes, then
    to the union of that result and the existing rows with the same keys. The intermediate result is materialized
    so that Spark can broadcast a small batch and shuffle only the affected table rows.
    """
    if warehouse.has_batch(table, batch_id):
        return
    changes = combine(changes)
    if warehouse.exists(table):
        changes = materialize(changes)
        changes = combine(union_all(changes, warehouse.read(table, keys=changes)))
    warehouse.upsert(table, changes, key, batch_id)
