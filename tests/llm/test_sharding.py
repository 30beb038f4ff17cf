"""Tests for the Feistel shuffle and the global row ordering it relies on."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from almoner.llm.ordering import with_cyclic_lag, with_row_numbers
from almoner.llm.sharding import FeistelPermutation, with_shards, write_shards
from tests.llm.brute_force import shuffled_position
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_covers_range_and_is_invertible(size):
    permutation = FeistelPermutation(size, seed=7)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_is_pseudorandom_and_seed_dependent():
    indices = np.arange(10_000)
    orders = [
        indices,
        *(FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.04
    large_permutation = FeistelPermutation(10**13)
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**13 - 1]))
    ) == [0, 10**13 - 1]
    with pytest.raises(ValueError):
        large_permutation.forward([10**13])


def test_shard_and_slot_are_independent_of_partitioning(spark):
    df = spark.range(1000).selectExpr("id * 3 + 4611686018427387904 AS doc_id")
    expected = [
        divmod(shuffled_position(row_number, 1000, seed=5), 16)[::-1]
        for row_number in range(1000)
    ]
    for source_df in (df, df.repartition(5, "doc_id")):
        assert [
            (row.shard, row.slot)
            for row in sorted(with_shards(source_df, seed=5).collect())
        ] == expected


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 300_000]),
        *[(3, "twin")] * 3,
        (None, "a"),
        (None, None),
    ]
    actual = with_shards(
        with_clashing_columns(documents(spark, rows)).withColumn("slot", lit("x")), 4
    ).collect()
    assert sorted(row.slot * 4 + row.shard for row in actual) == list(range(len(rows)))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        rows
    ) and keeps_clashing_columns(actual)
    assert with_shards(documents(spark, []), 4).collect() == []


def test_row_numbering_spreads_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(8000).selectExpr("IF(id % 2 = 0, NULL, id) AS doc_id")
    numbered_df, total = with_row_numbers(df, "doc_id", [], "number")
    actual = numbered_df.select(
        "number", "doc_id", spark_partition_id().alias("task")
    ).collect()
    assert total == 8000 and [row.doc_id for row in sorted(actual)] == [
        None
    ] * 4000 + list(range(1, 8000, 2))
    assert max(Counter(row.task for row in actual).values()) < 1600


@pytest.mark.parametrize("size", [0, 1, 2, 3000])
def test_cyclic_lag_returns_previous_value_across_range_partitions(spark, size):
    lagged_df = with_cyclic_lag(
        spark.range(size).selectExpr("id", "-id AS value"),
        "id",
        [],
        "value",
        "previous",
    )
    assert sorted(lagged_df.collect()) == [
        (i, -i, -((i - 1) % size)) for i in range(size)
    ]


def test_written_shards_contain_all_rows(spark, tmp_path):
    df = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    write_shards(df, str(tmp_path / "out"), shards=3, rows_per_run=10)
    written_df = spark.read.parquet(str(tmp_path / "out")).select(
        "doc_id", "text", "shard", "slot"
    )
    assert sorted(written_df.collect()) == sorted(with_shards(df, 3).collect())
