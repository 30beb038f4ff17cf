"""Data quality checks and profiling. Individual checks return their violations, so an empty result is a pass."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    stack,
    struct,
    when,
)

from almoner.functions.giving import count_sum
from almoner.functions.text import quoted
from almoner.operators.bloom import split_by_bloom_filter
from almoner.operators.reshape import union_all
from almoner.operators.skew import find_hot_keys, is_small, salted_join
from almoner.sources.scratch import materialize

# Target number of keys per task when searching for duplicates.
KEYS_PER_TASK = 400_000

# Maximum combined cardinality of the columns profiled in a single scan, about 20 MB per task.
SHARED_SCAN_VALUES = 200_000


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null keys with their ``row_count``."""
    counts = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def check_not_null(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a null key."""
    return df.filter(col(key).isNull())


def check_foreign_key(
    df: DataFrame, column: str, target: DataFrame, key: str
) -> DataFrame:
    """Return the non-null foreign keys with no match in ``target``, as ``missing_id`` and ``row_count``."""
    foreign_keys = df.groupBy(col(column).alias("missing_id")).agg(
        count("*").alias("row_count")
    )
    target_keys = target.select(col(key).alias("missing_id")).distinct()
    return foreign_keys.filter("missing_id IS NOT NULL").join(
        target_keys, "missing_id", "anti"
    )


def check_keys(models: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Run the unique and not-null tests on the key of each named model, reading each model once.

    Returns one row per model and test. ``failures`` counts duplicate keys or rows with a null key.
    """
    reports = []
    for model, (df, key) in models.items():
        key_counts = df.groupBy(col(key).alias("key")).count()
        totals = key_counts.selectExpr(
            "coalesce(sum(count), 0) AS model_rows",
            "count_if(key IS NOT NULL AND count > 1) AS unique",
            "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS not_null",
        )
        reports.append(totals.withColumn("model", lit(model)))
    results = union_all(*reports).unpivot(
        ["model", "model_rows"], None, "test_name", "failures"
    )
    return results.selectExpr(
        "model", "test_name", "model_rows", "failures", "failures = 0 AS passed"
    )


def check_rules(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows matching each failure condition in one pass, returning one row per group and ``rule``."""
    counts = df.groupBy(*group_by).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(rule)
            for rule, condition in failure_conditions.items()
        ),
    )
    return counts.unpivot([*group_by, "row_count"], None, "rule", "failures").select(
        *group_by, "rule", "row_count", "failures"
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate and null keys, each with its row count and number of distinct row versions.

    For large tables, candidates are found from the key column alone, so few other rows need a full comparison.
    """
    versions = _count_identical_rows(
        df if is_small(df) else _key_violation_candidates(df, key)
    )
    key_counts = versions.groupBy(col(key).alias("key_value")).agg(
        F.sum("copies").alias("row_count"), count("*").alias("version_count")
    )
    return key_counts.filter("key_value IS NULL OR row_count > 1").selectExpr(
        "key_value",
        "if(key_value IS NULL, 'not_null', 'unique') AS test_name",
        "row_count",
        "version_count",
    )


def classify_rows(df: DataFrame, key: str) -> DataFrame:
    """Classify rows by key validity.

    ``row_class`` is ``null_key`` for a null key, ``conflict`` if rows with the same key differ, ``clean`` for one
    row of any other key, or ``copy`` for its exact duplicates. ``copies`` is the number of identical input rows
    that an output row represents.

    Duplicate keys are found from the key column alone, so only their rows need a full comparison.
    """
    non_null_df = df.filter(col(key).isNotNull())
    hot_keys = find_hot_keys(non_null_df, [key])
    duplicate_keys = materialize(check_unique(df, key).select(key))
    versions = materialize(
        _count_identical_rows(
            salted_join(non_null_df, duplicate_keys, [key], "semi", hot_keys)
        )
    )
    conflicting_keys = check_unique(versions, key).select(
        key, lit(True).alias("_disputed")
    )
    class_counts_expr = (
        "if(_disputed, map('conflict', copies), map('clean', 1, 'copy', copies - 1))"
    )
    classified_duplicates = salted_join(
        versions, conflicting_keys, [key], "left", hot_keys
    ).selectExpr(
        *map(quoted, df.columns), f"explode({class_counts_expr}) AS (row_class, copies)"
    )
    return union_all(
        classified_duplicates.filter("copies > 0"),
        salted_join(non_null_df, duplicate_keys, [key], "anti", hot_keys).selectExpr(
            "*", "'clean' AS row_class", "1L AS copies"
        ),
        check_not_null(df, key).selectExpr(
            "*", "'null_key' AS row_class", "1L AS copies"
        ),
    )


def approx_distinct_counts(df: DataFrame) -> list[Column]:
    """Build an approximate distinct count aggregate for each column, aliased to the column's name."""
    return [approx_count_distinct(quoted(name), 0.1).alias(name) for name in df.columns]


def profile_columns(
    df: DataFrame, estimates: Mapping[str, int] | None = None
) -> DataFrame:
    """Compute row, null and distinct counts for each column, plus the total length of string columns.

    Low-cardinality columns share a scan, based on ``estimates`` from ``approx_distinct_counts``; the returned counts
    are always exact. Every other column is scanned and aggregated separately, so no task holds the values of several
    high-cardinality columns. The table should be stored in a columnar format.
    """
    column_groups, group_cardinality = [], 0
    cardinalities = {name: (estimates or {}).get(name, math.inf) for name in df.columns}
    for name in sorted(cardinalities, key=cardinalities.get):
        if (
            not column_groups
            or group_cardinality + cardinalities[name] > SHARED_SCAN_VALUES
        ):
            column_groups.append([])
            group_cardinality = 0
        column_groups[-1].append(quoted(name))
        group_cardinality += cardinalities[name]
    return union_all(
        *(_profile_in_one_scan(df.select(*columns)) for columns in column_groups)
    )


def _profile_in_one_scan(df: DataFrame) -> DataFrame:
    value_columns = {dtype: f"value_{i}" for i, (_, dtype) in enumerate(df.dtypes)}

    def build_profile(name: str, dtype: str) -> Column:
        value, frequency = (
            when(col("column_name") == name, col(column))
            for column in (value_columns[dtype], "count")
        )
        total_length = (
            count_sum(length(value) * frequency)
            if dtype == "string"
            else lit(None).cast("bigint")
        )
        return struct(
            lit(name).alias("column_name"),
            count_sum(frequency).alias("row_count"),
            count_sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            total_length.alias("total_length"),
        )

    # A global aggregation produces a profile for every column even when the table is empty.
    profiles = array(*(build_profile(name, dtype) for name, dtype in df.dtypes))
    return (
        _value_counts(df, value_columns)
        .agg(profiles.alias("profiles"))
        .select(inline("profiles"))
    )


def _value_counts(df: DataFrame, value_columns: Mapping[str, str]) -> DataFrame:
    """Count rows per ``column_name`` and value. Each value goes in the column for its type; the others are null."""
    if len(df.columns) == 1:
        counts = (
            df.toDF(*value_columns.values()).groupBy(*value_columns.values()).count()
        )
        return counts.withColumn("column_name", lit(df.columns[0]))
    stack_args = []
    for i, (name, column_dtype) in enumerate(df.dtypes):
        stack_args += [
            lit(i),
            *(
                col(quoted(name)) if dtype == column_dtype else lit(None)
                for dtype in value_columns
            ),
        ]
    stacked = df.select(
        stack(lit(len(df.columns)), *stack_args).alias(
            "position", *value_columns.values()
        )
    )
    counts = stacked.groupBy(*stacked.columns).count()
    return counts.withColumn("column_name", lit(df.columns)[col("position")])


def _key_violation_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a null or duplicate key, plus some false positives."""
    hot_keys = find_hot_keys(df, [key])
    is_null_or_hot = col(key).isNull() | (
        hot_keys.matches() if hot_keys else lit(False)
    )
    remaining_df = df.filter(~is_null_or_hot)
    # Map-side aggregation of nearly unique keys would save nothing and hold every key of an input split in memory.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // KEYS_PER_TASK + 1
    )
    duplicate_keys = materialize(
        check_unique(
            remaining_df.select(key).repartition(num_partitions, key), key
        ).select(key)
    )
    candidates, _ = split_by_bloom_filter(remaining_df, duplicate_keys, key)
    return candidates.union(df.filter(is_null_or_hot))


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("copies"))
