"""Global row numbers and lag values without a single-partition sort.

Sampled keys split the rows into range partitions of roughly equal size, each sorted by its own task. The sample
affects only the partitioning, not the result. The input is read more than once, so it must be deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from almoner.llm.tasks import make_temp_column_names
from almoner.operators.skew import find_hot_keys
from almoner.session import SHUFFLE_PARTITIONS
from almoner.sources.scratch import materialize
from almoner.sources.tables import literal_array

SAMPLED_KEYS_PER_RANGE = 64
MAX_SAMPLED_KEYS = 1_000_000


def with_row_numbers(
    df: DataFrame, key: str, tiebreakers: Sequence[Column], output_column: str
) -> tuple[DataFrame, int]:
    """Number rows from 0 by ascending ``key`` (nulls first), then ``tiebreakers``. Also return the row count."""
    ranges = _partition_by_range(df, key, tiebreakers)
    [range_column] = make_temp_column_names(ranges.rows, "range")
    rows = ranges.rows.withColumn(range_column, ranges.number)
    row_counts = dict(rows.groupBy(range_column).count().collect())
    offsets = literal_array(
        accumulate((row_counts.get(i, 0) for i in range(ranges.count)), initial=0),
        "bigint",
    )
    local_row_number = row_number().over(
        Window.partitionBy(range_column).orderBy(key, *tiebreakers)
    )
    numbered = rows.repartitionById(ranges.count, range_column).withColumn(
        output_column, offsets[col(range_column)] + local_row_number - 1
    )
    return numbered.drop(range_column, *ranges.working_columns), sum(
        row_counts.values()
    )


def with_cyclic_lag(
    df: DataFrame,
    key: str,
    tiebreakers: Sequence[Column],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's value, ordered by ``key`` and ``tiebreakers``. The first row wraps around to the last.

    The input is shuffled once. The last row of each range is replicated to the next range to supply its first lag.
    """
    ranges = _partition_by_range(df, key, tiebreakers)
    range_column, replica_column = make_temp_column_names(ranges.rows, "range", "guest")
    rows = ranges.rows.withColumn(range_column, ranges.number)
    is_last = ranges.position.eqNullSafe(ranges.last_positions[col(range_column)])
    rows = rows.withColumn(
        replica_column, explode(sequence(lit(0), is_last.cast("int")))
    )
    rows = rows.withColumn(
        range_column, (col(range_column) + col(replica_column)) % ranges.count
    ).repartitionById(ranges.count, range_column)
    previous = lag(value_column).over(
        Window.partitionBy(range_column).orderBy(
            desc(replica_column), key, *tiebreakers
        )
    )
    return (
        rows.withColumn(output_column, previous)
        .filter(col(replica_column) == 0)
        .drop(range_column, replica_column, *ranges.working_columns)
    )


@dataclass(frozen=True)
class _RangePartitions:
    """``count`` range partitions over the sort key ``position``. Each inclusive upper bound occurs in ``rows``."""

    rows: DataFrame
    working_columns: list[str]
    position: Column
    last_positions: Column
    count: int

    @property
    def number(self) -> Column:
        """Each row's partition index, found by binary search over the upper bounds."""

        def advance(index: Column, step: Column) -> Column:
            exceeds_bound = get(self.last_positions, index + step - 1) < self.position
            return when(exceeds_bound, index + step).otherwise(index)

        steps = lit([1 << power for power in reversed(range(self.count.bit_length()))])
        return aggregate(steps, lit(0), advance)


def _partition_by_range(
    df: DataFrame, key: str, tiebreakers: Sequence[Column]
) -> _RangePartitions:
    fields, temp_columns = [col(key)], []
    if find_hot_keys(df, [key]):
        # A materialized row id lets a partition boundary split a hot key, even between identical rows.
        temp_columns = make_temp_column_names(df, "serial")
        df = materialize(df.withColumn(temp_columns[0], monotonically_increasing_id()))
        fields += [*tiebreakers, col(temp_columns[0])]
    sort_key = struct(*(field.alias(f"field_{i}") for i, field in enumerate(fields)))
    sort_keys = df.select(sort_key.alias("position"))

    row_count, max_key = sort_keys.agg(F.count("*"), F.max("position")).first()
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    step = max(1, min(SAMPLED_KEYS_PER_RANGE, MAX_SAMPLED_KEYS // num_partitions))
    sample = sort_keys.sample(
        min(1.0, step * num_partitions / max(row_count, 1)), seed=0
    )
    sampled_keys = sample.agg(sort_array(collect_list("position"))).first()[0]
    bounds = [
        bound and bound.asDict()
        for bound in dict.fromkeys([*sampled_keys[step::step], max_key])
    ]
    upper_bounds = literal_array(
        bounds, sort_keys.schema["position"].dataType.simpleString()
    )
    return _RangePartitions(df, temp_columns, sort_key, upper_bounds, len(bounds))
