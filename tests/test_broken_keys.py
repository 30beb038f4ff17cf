"""Tests that key violations are found without comparing full rows for valid keys. All rows are synthetic."""

from almoner.operators import quality
from almoner.sources.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.datasets import table
from tests.workload import measured


def test_compares_full_rows_only_for_violating_keys(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 2000)
    unique_df = spark.range(20_000).selectExpr(
        "string(id) AS id", "sha2(string(id), 512) AS note"
    )
    hot_key_df = spark.range(10_000).selectExpr("'hot'", "string(id % 3)")
    edge_cases = [
        ("copy", None),
        ("copy", None),
        ("", "a"),
        ("", "b"),
        (None, "a"),
        ("Copy", None),
        ("7", "a"),
    ]
    df = materialize(
        unique_df.union(hot_key_df).union(
            table(spark, "id string, note string", edge_cases)
        )
    )
    with measured(spark) as workload:
        violations = quality.find_key_violations(df, "id").collect()
    duplicates = [
        ("hot", "unique", 10_000, 3),
        ("copy", "unique", 2, 1),
        ("", "unique", 2, 2),
        ("7", "unique", 2, 2),
    ]
    assert_rows_equal(violations, [*duplicates, (None, "not_null", 1, 1)])
    assert 0 < workload.shuffled_bytes < 20_000 * 128 / 4
