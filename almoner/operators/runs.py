"""Lag and gaps-and-islands operators that avoid sorting all rows of a key in one task.

Each key's rows are split into consecutive blocks. Rows are compared within each block, and only those on block
boundaries are then shuffled by key. ``order_by`` must be non-null and unique within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from almoner.operators.skew import is_small
from almoner.sources.scratch import materialize


def with_previous_row(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row with the same key, or null for the key's first row."""
    row_struct = struct(*(column for column in df.columns if column not in key))
    previous_by_key = lag(row_struct).over(Window.partitionBy(*key).orderBy(*order_by))
    if is_small(df):
        return df.withColumn("previous", previous_by_key)

    # Blocks are range partitions of similar size. Their bounds are sampled, so materialize them to keep them stable.
    partitioned_df = (
        materialize(df)
        .repartitionByRange(*key, *order_by)
        .withColumn("_block", spark_partition_id())
    )
    block_window = Window.partitionBy(*key, "_block").orderBy(*order_by)
    lagged_df = materialize(partitioned_df).withColumns(
        {
            "previous": lag(row_struct).over(block_window),
            "_has_next": lead(lit(True)).over(block_window),
        }
    )
    is_boundary = expr("previous IS NULL OR _has_next IS NULL")
    boundary_df = lagged_df.filter(is_boundary).withColumn(
        "previous", coalesce("previous", previous_by_key)
    )
    return (
        lagged_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop("_block", "_has_next")
    )


def collapse_runs(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    state_columns: Sequence[str],
    block: Column,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state_columns`` (null-safe) into one row per run.

    Each run is returned as its first row, plus ``run_rows`` and ``run_end``: the ``order_by`` value at which
    the next run starts, or null for the last run. ``block`` must be non-decreasing in ``order_by``, for example
    a timestamp truncated to the hour.
    """
    state_struct = struct(*state_columns)
    block_window = Window.partitionBy(*key, "_block").orderBy(order_by)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = df.withColumn("_block", block).withColumns(
        {
            "_position": row_number().over(block_window),
            "_block_rows": count("*").over(full_block_window),
            "_continues": state_struct.eqNullSafe(lag(state_struct).over(block_window)),
        }
    )
    next_position = coalesce(
        lead("_position").over(block_window), col("_block_rows") + 1
    )
    block_runs = numbered_df.filter("NOT _continues").select(
        *df.columns,
        lead(order_by).over(block_window).alias("run_end"),
        (next_position - col("_position")).alias("run_rows"),
        "_position",
    )
    is_boundary = expr("_position = 1 OR run_end IS NULL")

    key_window = Window.partitionBy(*key).orderBy(order_by)
    is_continuation = (col("_position") == 1) & state_struct.eqNullSafe(
        lag(state_struct).over(key_window)
    )
    boundary_runs = block_runs.filter(is_boundary).withColumns(
        {
            "_opens": ~is_continuation,
            "run_end": coalesce("run_end", lead(order_by).over(key_window)),
        }
    )
    non_key_columns = [column for column in df.columns if column not in key]
    merged_runs = (
        boundary_runs.withColumn("_run", count_if("_opens").over(key_window))
        .groupBy(*key, "_run")
        .agg(
            min_by(struct(*non_key_columns), order_by).alias("_first"),
            max_by("run_end", order_by).alias("run_end"),
            F.sum("run_rows").alias("run_rows"),
        )
        .select(*key, "_first.*", "run_end", "run_rows")
    )
    return block_runs.filter(~is_boundary).drop("_position").unionByName(merged_runs)
