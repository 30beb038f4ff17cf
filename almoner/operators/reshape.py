"""Helpers to union, unpivot and deduplicate DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, struct

from almoner.functions.text import quoted


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union named DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        *(df.select(lit(name).alias(source_column), "*") for name, df in dfs.items())
    )


def unpivot_matrix(
    wide_df: DataFrame, name_column: str, value_column: str
) -> DataFrame:
    """Unpivot an integer matrix to one row per cell, using its first column as the row ID. Nulls are kept."""
    id_column, *columns = map(quoted, wide_df.columns)
    if not columns:
        null_exprs = (f"string(NULL) AS {name_column}", f"int(NULL) AS {value_column}")
        return wide_df.selectExpr(id_column, *null_exprs).limit(0)
    typed_df = wide_df.selectExpr(
        id_column, *(f"CAST({column} AS int) AS {column}" for column in columns)
    )
    return typed_df.unpivot(id_column, None, name_column, value_column)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the shuffle, and
    it also works on streaming DataFrames.
    """
    other_columns = [column for column in df.columns if column not in (*key, *order_by)]
    latest_df = df.groupBy(*key).agg(
        F.max(struct(*order_by, *other_columns)).alias("winner")
    )
    return latest_df.select(*key, "winner.*").select(*df.columns)


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, such as a parsed document, without repeated evaluation in filters.

    The optimizer inlines an ordinary column's expression into every filter that references it. It cannot do
    so with the output of a generator.
    """
    return df.withColumn(name, explode(array(expression)))
