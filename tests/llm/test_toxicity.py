"""Toxicity tests: maximal segments against brute force, their statistics against simulation, and held-out scoring.

All texts are synthetic. The insults are nonsense words built from two stems.
"""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from almoner.llm.arrays import lengths_to_offsets
from almoner.llm.toxicity.scoring import drop_toxic, fit_toxicity_model, with_toxicity
from almoner.llm.toxicity.segments import (
    GumbelTail,
    joint_evidence,
    find_maximal_segments,
)
from almoner.llm.toxicity.word_odds import CONCENTRATION, STEM_BYTES, count_words
from almoner.llm.words import TokenizedTexts
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_words,
    with_clashing_columns,
    words_of,
)

VOCABULARY = random_words(Random(0), 400)
INSULTS = [
    stem + ending
    for stem in ("zyxwv", "qqjyx")
    for ending in ("a", "er", "ish", "ling", "os")
]


def text(rng, n_words, n_insults=0):
    words = rng.choices(VOCABULARY, k=n_words) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def corpus(rng, count):
    """Generate a corpus in which every fifth text is toxic."""
    return [
        text(rng, rng.choice([20, 100, 600]), 2 * (i % 5 == 0)) for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [
        *((i, int(i % 5 == 0)) for i in range(600)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
        (600, 0),
    ]
    df = with_clashing_columns(
        documents(spark, [*corpus(Random(1), 600), *EDGE_CASE_TEXTS])
    )
    return fit_toxicity_model(
        df.withColumns({"label": lit(1), "toxic": lit(1)}),
        labels(spark, label_rows * 2),
    )


@settings(max_examples=400)
@given(st.lists(st.lists(st.integers(-4, 3), max_size=18), max_size=4))
def test_maximal_segments_match_brute_force(sequences):
    offsets = lengths_to_offsets(np.array([len(scores) for scores in sequences], int))
    actual = find_maximal_segments(
        np.array([score for scores in sequences for score in scores], int), offsets
    )
    expected = [
        (row, *segment)
        for row, scores in enumerate(sequences)
        for segment in brute_force.maximal_segments(scores, offsets[row])
    ]
    assert list(zip(*actual)) == expected


def test_segment_scan_handles_long_downward_trend():
    scores = np.append(np.tile([1, -2], 200_000), 10**6)
    assert (
        len(find_maximal_segments(scores, np.array([0, len(scores)])).rows) == 200_001
    )


def test_gumbel_tail_false_positive_rate_is_independent_of_length():
    lengths = np.tile([100, 3000], 1500)
    scores = np.rint(
        np.random.default_rng(1).normal(-1500, 1000, lengths.sum())
    ).astype(int)
    segments = find_maximal_segments(scores, lengths_to_offsets(lengths))
    max_scores = np.zeros(len(lengths))
    np.maximum.at(max_scores, segments.rows, segments.scores / 1000)
    p_values = np.exp(
        -joint_evidence(
            GumbelTail.fit(max_scores, lengths, 1.0).surprise(max_scores, lengths),
            np.ones(3000, int),
        )
    )
    assert (p_values < 0.05).reshape(-1, 2).mean(axis=0) == pytest.approx(
        [0.05, 0.05], abs=0.02
    )


def test_joint_evidence_of_two_segments_matches_simulation():
    top_two_sums = -np.log(
        np.random.default_rng(2).exponential(size=(2_000_000, 2)).cumsum(axis=1)
    ).sum(axis=1)
    assert joint_evidence(np.array([8.0]), np.array([2])) == pytest.approx(
        -np.log((top_two_sums > 8).mean()), abs=0.15
    )


def test_word_odds_are_smoothed_with_stem_priors(spark):
    examples = [
        ("zyxwva zyxwver zyxwva the", 1),
        ("zyxwvling The", 1),
        ("the zyxophone zyx", 0),
        ("a überlänge", 0),
    ]
    odds = count_words(spark.createDataFrame(examples, "text string, label int"))

    def compute_log_odds(word, train_examples):
        counts = Counter(
            (other.encode(), label)
            for content, label in train_examples
            for other in set(words_of(content))
        )
        stems = [word[:size] for size in STEM_BYTES if len(word) > size]
        levels = [
            *(
                {other for other, _ in counts if other[:-1].startswith(stem)}
                for stem in stems
            ),
            {word},
            set(),
        ]
        toxic_rate = base_rate = (5 + 1) / (10 + 2)
        for parent_words, child_words in zip(levels, levels[1:]):
            n_clean, n_toxic = (
                sum(counts[other, label] for other in parent_words - child_words)
                for label in (0, 1)
            )
            toxic_rate = (n_toxic + CONCENTRATION * toxic_rate) / (
                n_clean + n_toxic + CONCENTRATION
            )
        return np.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate)

    query_words = ["zyxwva", "zyxwvos", "zyxophone", "zyx", "the", "überlängen", "new"]
    assert odds.log_odds(TokenizedTexts(pa.array(query_words))) == pytest.approx(
        [compute_log_odds(word.encode(), examples) for word in query_words]
    )
    leave_one_out = [
        compute_log_odds(word.encode(), examples[1:])
        for word in words_of(examples[0][0])
    ]
    assert odds.log_odds(
        TokenizedTexts(pa.array([examples[0][0]])), np.array([1])
    ) == pytest.approx(leave_one_out)


def test_classifies_held_out_texts_of_varying_length(spark, model):
    df = documents(spark, corpus(Random(2), 500))
    retained_ids = {row.doc_id for row in drop_toxic(df, model).collect()}
    assert len(retained_ids ^ {i for i in range(500) if i % 5}) <= 5
    assert "Exchange" not in get_physical_plan(with_toxicity(df, model))


def test_detects_all_toxic_passages_in_long_text_with_unseen_suffixes(spark, model):
    filler = text(Random(3), 150_000)
    texts = [
        f"{filler} Zyxwvest, qqjyxing! {filler} qqjyxa {VOCABULARY[0]} zyxwver",
        f"{filler} {filler}",
    ]
    toxic, clean = (
        with_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .drop("text")
        .collect()
    )
    assert [passage[:2] for passage in toxic.toxic_passages] == [
        (150_000, 150_002),
        (300_002, 300_005),
    ]
    assert toxic.score > 0.9 > 0.1 > clean.score and not clean.toxic_passages


def test_edge_case_and_duplicate_rows_score_low_and_preserve_columns(spark, model):
    df = with_clashing_columns(
        documents(spark, [(None, edge_case) for edge_case in EDGE_CASE_TEXTS] * 2)
    )
    rows = with_toxicity(
        df.withColumns({"score": lit("old"), "best": create_map()}), model
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and keeps_clashing_columns(rows)
    assert all(
        0 <= row.score < 0.1 and row.toxic_passages == [] and row.best == {}
        for row in rows
    )
    assert with_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "is_zero"),
    [([], True), ([(0, 0), (1, 0)], True), ([(0, 1), (1, 1)], False)],
)
def test_single_class_or_empty_labels_give_constant_score(spark, marks, is_zero):
    df = documents(spark, [None, "qqjyxa", "plain words"])
    scores = {
        row.score
        for row in with_toxicity(
            df, fit_toxicity_model(df, labels(spark, marks))
        ).collect()
    }
    assert len(scores) == 1 and (scores == {0} if is_zero else min(scores) > 0.5)


def test_max_examples_limits_training_sample(spark):
    df = documents(spark, [f"word{i}" for i in range(50)])
    fitted_model = fit_toxicity_model(
        df, labels(spark, [(i, i % 2) for i in range(50)]), max_examples=12
    )
    assert fitted_model.odds.counts[-1].sum() == 12
