"""Exact global row numbers and quantile scores without a single-partition sort."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from almoner.sources.scratch import materialize
from almoner.sources.tables import literal_array

# Values are ranked within bands of this width, each holding at most 100,000 distinct monetary amounts.
BAND_WIDTH = 1000

# ``monotonically_increasing_id`` stores the row index in this many low bits, below the partition ID.
ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, name: str, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based row number in the given order. Uses a range-partitioned sort and collects only partition sizes."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    return sorted_df.withColumn(
        name,
        literal_array(offsets, "bigint")[partition_id] + col(name) % (1 << ROW_BITS),
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a score from 1 to ``num_quantiles`` for each named measure, which must be a count or a monetary amount.

    With N rows, of which w have a strictly lower value, the score is ``1 + floor(num_quantiles * w / N)``, so
    ties always get the same score. This equals one plus the number of quantile boundaries below the value.
    """
    boundaries = _quantile_boundaries(df, measures, num_quantiles)
    return df.withColumns(
        {
            name: sum(
                (
                    (measure > boundary).cast("int")
                    for boundary in boundaries.get(name, [])
                ),
                lit(1),
            )
            for name, measure in measures.items()
        }
    )


def _quantile_boundaries(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> dict[str, list]:
    """Compute the ``num_quantiles - 1`` exact quantile boundaries of each measure from cumulative row counts."""
    values = df.select(*(measure.alias(name) for name, measure in measures.items()))
    counts = (
        values.unpivot([], None, "measure", "value").groupBy("measure", "value").count()
    )
    counts = counts.withColumn("band", floor(col("value") / BAND_WIDTH))

    band_window = Window.partitionBy("measure").orderBy("band")
    bands = (
        counts.groupBy("measure", "band")
        .agg(F.sum("count").alias("band_rows"))
        .withColumn(
            "rows_before", F.sum("band_rows").over(band_window) - col("band_rows")
        )
        .withColumn("total", F.sum("band_rows").over(Window.partitionBy("measure")))
    )
    # Each boundary falls in exactly one band, so this has one row per measure and boundary and can be broadcast.
    boundary_bands = (
        bands.withColumn("level", explode(sequence(lit(1), lit(num_quantiles - 1))))
        .selectExpr(
            "*",
            f"(level * total + {num_quantiles - 1}) DIV {num_quantiles} - rows_before AS position",
        )
        .filter("position BETWEEN 1 AND band_rows")
    )
    value_window = Window.partitionBy("measure", "level").orderBy("value")
    boundaries = (
        counts.join(broadcast(boundary_bands), ["measure", "band"])
        .withColumn("rows_through", F.sum("count").over(value_window))
        .filter("position BETWEEN rows_through - count + 1 AND rows_through")
    )
    return dict(boundaries.groupBy("measure").agg(collect_list("value")).collect())
