"""Joins for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most joins here
have an aggregate on one side, whose partitioning the join reuses, so hot keys are salted explicitly.
Nothing in this module forces a broadcast: Spark chooses one only for a side that it knows to be small.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from almoner.functions.text import quoted
from almoner.session import SHUFFLE_PARTITIONS

# Inputs below this size fit in one task regardless of key distribution, so hot key detection is skipped.
SMALL_INPUT_SETTING = "spark.almoner.smallInputBytes"
SMALL_INPUT_BYTES = 8 << 20

SAMPLE_BYTES = 512 << 10
MIN_SAMPLE_FRACTION = 0.001
MIN_SAMPLED_ROWS = 20

# Any key outside the 1,000 most frequent holds under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000

# Target number of rows per side in one tile of a many-to-many join.
TILE_ROWS = 1000

# Below this stored size per core, text is read by too few tasks to use all cores.
TEXT_BYTES_PER_CORE = 4 << 20
TEXT_BYTES_PER_TASK = 256 << 10


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of a DataFrame's inputs. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame's input is too small for any key to overload a task."""
    limit = int(df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES)))
    return estimate_input_bytes(df) < limit


def spread(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition compressed text so that it is parsed in parallel. Large inputs are not shuffled."""
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    num_tasks = min(num_cores, input_bytes // TEXT_BYTES_PER_TASK)
    if num_tasks < 2 or input_bytes > num_cores * TEXT_BYTES_PER_CORE:
        return df
    return df.repartition(num_tasks, unique_column)


def row_salt(df: DataFrame) -> Column:
    """Return a deterministic salt for distributing rows that share a key.

    The salt depends on a row's content and input partition, never on row order or randomness, so a retried task
    partitions its rows the same way. Duplicate rows from different partitions get different salts.
    """
    return F.hash(*_hashable_columns(df)).cast("bigint") + spark_partition_id()


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed values of some key columns, and the number of salt buckets per key."""

    columns: Sequence[str]
    hashes: Sequence[int]
    parts: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return expr(
            f"{_key_hash(self.columns)} IN ({', '.join(map(str, self.hashes))})"
        )

    def scatter(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets."""
        bucket = pmod(row_salt(df), lit(self.parts)).cast("int")
        return df.withColumn(salt_column, when(self.matches(), bucket).otherwise(0))

    def replicate(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each hot key's rows to all of its salt buckets."""
        max_bucket = when(self.matches(), self.parts - 1).otherwise(0)
        return df.withColumn(salt_column, explode(sequence(lit(0), max_bucket)))


# Disables salting for a join side whose keys are known to be unique.
NO_HOT_KEYS = HotKeys(columns=(), hashes=(), parts=1)


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Detect hot keys with ``sample_hot_keys``, unless the input is too small for any key to overload a task."""
    return NO_HOT_KEYS if is_small(df) else sample_hot_keys(df, columns)


def sample_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find the keys that would each fill at least half a shuffle partition. Null is treated as a regular key.

    Key frequencies are estimated from a sample, which affects only partitioning and never query results.
    """
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(estimate_input_bytes(df), 1))
    )
    sample = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .selectExpr(f"{_key_hash(columns)} AS key")
    )
    counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    total = counts.pop(None, 0)
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    hot_hashes = [
        key
        for key, count in counts.items()
        if count >= max(MIN_SAMPLED_ROWS, total / num_partitions / 2)
    ]
    if not hot_hashes:
        return NO_HOT_KEYS
    return HotKeys(
        columns,
        hot_hashes,
        math.ceil(8 * num_partitions * max(counts.values()) / total),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the left side's hot keys to spread them across tasks.

    Pass ``hot`` when the keys are already known, or are cheaper to detect in the table that ``left`` was
    derived from; it may cover a subset of the join columns. ``hot_right`` also salts the right side of an
    inner or left join, and must have been computed from that side's rows with a non-null key.
    """
    if how not in ("inner", "left", "semi", "anti") or (
        hot_right and how in ("semi", "anti")
    ):
        raise ValueError(f"A {how} join cannot be salted this way.")
    hot = find_hot_keys(left, on) if hot is None else hot
    salt_columns = []
    if hot:
        left = hot.scatter(left, "_salt")
        right = hot.replicate(right, "_salt")
        salt_columns.append("_salt")
    if not hot_right:
        return left.join(right, [*on, *salt_columns], how).drop(*salt_columns)

    left = hot_right.replicate(left, "_right_salt")
    right = hot_right.scatter(right, "_right_salt")
    salt_columns.append("_right_salt")
    joined = left.join(
        right.withColumn("_matched", lit(True)), [*on, *salt_columns], how
    )
    # Drop replicated left rows that hit an empty salt bucket: their key has matches in another bucket.
    return joined.filter(col("_matched").isNotNull() | ~hot_right.matches()).drop(
        "_matched", *salt_columns
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], group_size: str
) -> DataFrame:
    """Perform a many-to-many inner join, splitting each large key group's cross product across tasks.

    On both sides, the ``group_size`` column holds the number of rows that share the key. Each group is split into
    a square grid of tiles with about ``TILE_ROWS`` rows per side, and every pair is joined in exactly one tile.
    """
    num_buckets = ceil(col(group_size) / TILE_ROWS)
    left_bucket, right_bucket = (
        pmod(xxhash64(*_hashable_columns(df)), num_buckets) for df in (left, right)
    )
    all_buckets = explode(sequence(lit(0).cast("bigint"), num_buckets - 1))
    left = left.withColumn("_row", left_bucket).withColumn("_column", all_buckets)
    right = right.withColumn("_column", right_bucket).withColumn("_row", all_buckets)
    # Few rows can produce many pairs. A fixed partition count stops Spark from coalescing tiles that look small.
    spark = left.sparkSession
    tile_keys = [*on, "_row", "_column"]
    num_tasks = (
        spark.sparkContext.defaultParallelism
        if is_small(left)
        else int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return (
        left.repartition(num_tasks, *tile_keys)
        .join(right.drop(group_size), tile_keys)
        .drop("_row", "_column")
    )


def salted_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a DataFrame with a salt as the tiebreaker, so that a skewed sort key can span several partitions."""
    return df.withColumn("_salt", row_salt(df)).orderBy(*order, "_salt").drop("_salt")


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting those that contain maps or variants to string because Spark cannot hash them."""
    unhashable = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    if not unhashable:
        return [col("*")]
    return [
        expr(f"string({quoted(name)})" if name in unhashable else quoted(name))
        for name in df.columns
    ]


def _key_hash(columns: Sequence[str]) -> str:
    """Build SQL that hashes the key columns as strings, so both join sides agree even if their numeric types differ."""
    string_exprs = (f"string({quoted(column)})" for column in columns)
    return f"xxhash64({', '.join(string_exprs)})"
