"""Test language identification against the Naive Bayes formula computed on unhashed n-grams."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from almoner.llm import language_id
from almoner.llm.language_id import (
    LONGEST_NGRAM,
    SMOOTHING,
    fit_language_model,
    filter_by_language_score,
    with_language_predictions,
)
from almoner.llm.stages import identify_language
from tests.llm.corpus import documents, keeps_clashing_columns, with_clashing_columns

LABELLED_TEXTS = [
    ("en", "The weather is nice and the children are playing."),
    ("en", "What is this?"),
    ("de", "Das Wetter ist schön und die Kinder spielen."),
    ("ru", "Погода хорошая, и дети играют."),
]


def fit(spark, rows, **options):
    return fit_language_model(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2), **options
    )


def ngrams(text):
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        letters[i : i + size]
        for size in range(1, LONGEST_NGRAM + 1)
        for i in range(len(letters) - size + 1)
    ]


def posteriors(text):
    counts = defaultdict(Counter)
    for lang, example in LABELLED_TEXTS:
        counts[lang].update(ngrams(example))
    vocabulary = set().union(*counts.values())
    scores = {}
    for lang, ngram_counts in counts.items():
        total = ngram_counts.total() + SMOOTHING * len(vocabulary)
        likelihoods = [
            (ngram_counts[ngram] + SMOOTHING) / total
            for ngram in ngrams(text)
            if ngram in vocabulary
        ]
        scores[lang] = math.prod(likelihoods) ** (1 / LONGEST_NGRAM) * sum(
            row[0] == lang for row in LABELLED_TEXTS
        )
    return {lang: score / sum(scores.values()) for lang, score in scores.items()}


def test_scores_match_posterior_probabilities(spark):
    model = fit(
        spark,
        [*LABELLED_TEXTS, (None, "unlabelled text teaches nothing")],
        bucket_bits=22,
    )
    for row in with_language_predictions(
        documents(spark, ["ist", "THE 3 kinder!", "дети", "a", "語"]), model
    ).collect():
        expected = posteriors(row.text)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(expected[row.lang_pred], abs=1e-4)


def test_classifies_edge_case_and_long_texts(spark):
    model = fit(spark, [*LABELLED_TEXTS, ("de", None), ("de", "")])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 🙂"),
        (4, "the " * 10 + "die schön " * 90_000),
        *[(None, "the children")] * 2,
    ]
    df = with_clashing_columns(documents(spark, rows)).withColumn("score", lit("own"))
    actual = with_language_predictions(df, model).collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "de",
        "en",
        "en",
    ] and keeps_clashing_columns(actual)
    assert [row.score for row in actual[:4]] == [0, 0, 0, 1]
    assert filter_by_language_score(df, model).collect() == df.collect()[3:]
    assert with_language_predictions(documents(spark, []), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    df = documents(spark, ["same"])
    tied_model = fit(spark, [(lang, "same") for lang in "cba"])
    assert with_language_predictions(df, tied_model).first()[2:] == (
        "a",
        pytest.approx(1 / 3),
    )
    assert filter_by_language_score(df, tied_model).collect() == []
    assert with_language_predictions(df, fit(spark, [])).first()[2:] == ("und", 0)


def test_oversized_model_raises_instead_of_reducing_buckets(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 1 << 12)
    with pytest.raises(ValueError, match="bucket_bits=10"):
        fit(spark, LABELLED_TEXTS)
    assert fit(spark, LABELLED_TEXTS, bucket_bits=10).log_probabilities.shape == (
        3,
        (1 << 10) + 1,
    )


def test_stage_treats_und_as_unlabelled_and_allows_missing_lang_column(spark):
    rows = [*LABELLED_TEXTS, ("und", "The children are nice."), ("en", "123")]
    docs_df = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    for df in (docs_df, docs_df.drop("lang")):
        assert {row.text for row in identify_language(spark, df, "").collect()} == {
            text for _, text in rows[:-1]
        }
