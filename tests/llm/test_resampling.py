"""Tests for importance resampling against a pure-Python reference implementation. All texts are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, create_map, lit

from almoner.llm import resampling
from almoner.llm.resampling import (
    HashedNgrams,
    fit_importance_model,
    resample,
    with_sample_ranks,
    with_importance_weights,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    random_words,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


@pytest.mark.parametrize(
    ("shortest", "longest", "percent"), [(1, 1, 30), (1, 3, 100), (2, 2, 0)]
)
def test_weights_and_ranks_match_brute_force_on_edge_cases(
    spark, as_if_large, shortest, longest, percent
):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE École_x\x1fy\xa0z@[`{",
        *(random_text(rng, rng.randint(1, 30)) for _ in range(60)),
    ]
    rows = [
        *enumerate(texts),
        *[(7, texts[-1])] * 40,
        (None, texts[-2]),
        (None, None),
        (-1, random_text(rng, 200_000)),
    ]
    targets = [None, "", *texts[-5:], texts[-1]]
    df = documents(spark, rows)
    model = fit_importance_model(
        df, documents(spark, targets), HashedNgrams(shortest, longest, 97)
    )
    assert "Exchange" not in get_physical_plan(with_importance_weights(df, model))
    actual_df = with_sample_ranks(
        with_importance_weights(df, model), percent, seed=5, min_words=2
    ).select(*RESULT_COLUMNS)
    assert_rows_equal(
        actual_df,
        brute_force.importance_sample(
            rows, targets, range(shortest, longest + 1), 97, percent, 5, 2
        ),
    )


@pytest.mark.parametrize(
    "ngrams", [HashedNgrams(1, 1), HashedNgrams(1, 4), HashedNgrams(3, 3)]
)
def test_chunking_preserves_all_ngrams(monkeypatch, ngrams):
    text = random_text(Random(2), 300).replace("a", " ,  ").encode()
    [(word_count, checksums)] = ngrams.checksums(text)
    monkeypatch.setattr(resampling, "PIECE_BYTES", 2)
    chunks = list(ngrams.checksums(text))
    assert sum(count for count, _ in chunks) == word_count
    assert sorted(
        checksum for _, chunk_checksums in chunks for checksum in chunk_checksums
    ) == sorted(checksums)


def test_ties_are_broken_by_ascending_id_with_nulls_last(spark):
    ids_df = spark.createDataFrame(
        [(3,), (None,), (1,), (2,), (-4,)], "doc_id bigint"
    ).selectExpr("*", "20 AS n_words")
    noise_df = with_sample_ranks(ids_df.withColumn("weight", lit(0)))
    tied_df = with_sample_ranks(
        noise_df.withColumn("weight", -col("score")), percent=99.9
    )
    assert_rows_equal(
        tied_df.select("doc_id", "rank"),
        [(-4, 1), (1, 2), (2, 3), (3, 4), (None, None)],
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    triple_weight_expr = "IF(id % 2 = 0, 1099, 0) AS weight"
    ranked_df = with_sample_ranks(
        spark.range(100_000).selectExpr(
            "id AS doc_id", "20 AS n_words", triple_weight_expr
        ),
        2,
    )
    ranks, upweighted_fraction = (
        ranked_df.filter("rank IS NOT NULL")
        .selectExpr("collect_list(rank)", "avg(sign(weight))")
        .first()
    )
    assert sorted(ranks) == list(
        range(1, 2001)
    ) and upweighted_fraction == pytest.approx(0.75, abs=0.03)


def test_sample_matches_target_topic_and_preserves_columns(spark):
    rng = Random(3)
    topics = [random_words(rng, 50) for _ in range(4)]
    texts = [" ".join(rng.choices(topics[i % 4], k=30)) for i in range(200)]
    target_df = documents(spark, [" ".join(rng.choices(topics[1], k=500))])
    df = with_clashing_columns(documents(spark, texts)).withColumns(
        {"rank": lit("old"), "_order": create_map()}
    )
    rows = resample(df, target_df).collect()
    assert sorted(row.rank for row in rows) == list(
        range(1, 21)
    ) and keeps_clashing_columns(rows)
    assert all(
        row.doc_id % 4 == 1 and row.text == texts[row.doc_id] and row["_order"] == {}
        for row in rows
    )


def test_handles_empty_source_or_target(spark):
    rows = list(enumerate([random_text(Random(4), 25)] * 10))
    empty_df = documents(spark, [])
    assert resample(empty_df, documents(spark, rows)).isEmpty()
    actual_df = resample(
        documents(spark, rows), empty_df, 100, 2024, ngrams=HashedNgrams(1, 1)
    ).select(*RESULT_COLUMNS)
    assert_rows_equal(actual_df, brute_force.importance_sample(rows, [], percent=100))
