"""Tests that salted and tiled joins match regular joins and distribute hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from almoner.operators import skew
from almoner.session import session_settings
from almoner.sources.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.datasets import table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def left(spark):
    keys = (
        ["hot"] * 300
        + [None] * 200
        + ["hot on the right", "only on the left"]
        + [f"k{n}" for n in range(400)]
    )
    return table(spark, "position int, key string", enumerate(keys))


@pytest.fixture
def right(spark):
    keys = (
        ["hot", "hot"] + ["hot on the right"] * 25 + [f"k{n}" for n in range(0, 400, 9)]
    )
    return table(spark, "other int, key string", enumerate(keys))


def get_max_task_share(spark, df):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_task = Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        )
    return max(rows_per_task.values()) / sum(rows_per_task.values())


def test_find_hot_keys_detects_only_skewed_keys(left):
    hot_keys = skew.find_hot_keys(left, ["key"])
    assert_rows_equal(
        left.filter(hot_keys.matches()).select("key").distinct(), [("hot",), (None,)]
    )


def test_find_hot_keys_skips_small_inputs(spark, left):
    with session_settings(spark, {skew.SMALL_INPUT_SETTING: "1000000"}):
        assert not skew.find_hot_keys(left, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(left, right, how):
    assert_rows_equal(
        skew.salted_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_both_sides_matches_regular_join(left, right, how):
    hot_right = skew.find_hot_keys(right, ["key"])
    assert hot_right
    assert_rows_equal(
        skew.salted_join(left, right, ["key"], how, hot_right=hot_right),
        left.join(right, "key", how),
    )


def test_salted_join_rejects_full_outer_join(left, right):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(left, right, ["key"], "full")


@pytest.mark.parametrize("payload", ["id", "0"], ids=["differing rows", "exact copies"])
def test_salted_join_distributes_hot_key_across_partitions(spark, right, payload):
    range_df = spark.range(0, 6400, numPartitions=64)
    skewed_df = range_df.selectExpr(
        "if(id >= 0, 'hot', 'cold') AS key", f"{payload} AS payload"
    )
    assert get_max_task_share(spark, skewed_df.join(right, "key")) == 1
    assert (
        get_max_task_share(spark, skew.salted_join(skewed_df, right, ["key"])) <= 0.25
    )


def test_tiled_join_emits_each_pair_once_and_balances_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 10)
    rows = [("big", 90, n) for n in range(90)] + [("lone", 1, 0)]
    left_df = materialize(table(spark, "key string, size int, one int", rows))
    right_df = left_df.withColumnRenamed("one", "other")
    pairs_df = skew.tiled_join(left_df, right_df, ["key"], "size")
    assert_rows_equal(pairs_df, left_df.join(right_df.drop("size"), "key"))
    assert get_max_task_share(spark, pairs_df) <= 0.25
    assert (
        get_max_task_share(
            spark, skew.tiled_join(left_df, broadcast(right_df), ["key"], "size")
        )
        <= 0.25
    )


def test_salted_join_supports_map_and_variant_columns(spark, as_if_large):
    exprs = (
        "map('a', id) AS tags",
        "struct(array(map(id, 1))) AS `nested.map`",
        "parse_json(string(id)) AS document",
    )
    left_df = spark.range(3000).selectExpr("id % 2 AS key", *exprs)
    right_df = spark.range(2).selectExpr("id AS key")
    assert (
        skew.find_hot_keys(left_df, ["key"])
        and skew.salted_join(left_df, right_df, ["key"]).count() == 3000
    )
