"""Tests for the Bloom filter split, which allows false positives but no false negatives or dropped rows."""

import pytest

from almoner.operators import bloom
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(bloom.MAX_WORDS, 200), (100, 8000), (10, 18_000)]
)
def test_split_preserves_all_rows_with_no_false_negatives(
    spark, monkeypatch, max_words, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = spark.range(-10_000, 10_000).selectExpr("id", "nullif(id, 0) AS key")
    splits = bloom.split_by_bloom_filter(df, df.filter("id % 10 = 0"), "key")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(-10_000, 10_000))
    assert (
        all(row_id % 10 for row_id in unmatched_ids)
        and len(candidate_ids) - 2000 <= most_strangers
    )


def test_shuffles_only_keys_and_empty_key_set_matches_nothing(spark, as_if_large):
    candidates_df, unmatched_df = bloom.split_by_bloom_filter(
        spark.range(50), spark.range(50).filter("id > 99"), "id"
    )
    assert get_physical_plan(unmatched_df).count(
        "Exchange hashpartitioning"
    ) == 1 and "BroadcastHashJoin" in get_physical_plan(unmatched_df)
    assert (candidates_df.count(), unmatched_df.count()) == (0, 50)
