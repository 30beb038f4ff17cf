"""Tests for PII patterns, the semi-Markov CRF and redaction. All names, numbers and credentials are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.pii import crf
from almoner.llm.pii.crf import SemiMarkovCrf
from almoner.llm.pii.detection import redact_pii, with_pii_spans
from almoner.llm.pii.examples import EXAMPLE_SCHEMA, generate_synthetic_example
from almoner.llm.pii.patterns import find_pattern_spans
from almoner.llm.pii.segments import Lattice
from almoner.llm.pii.training import fit_default_model, fit_model
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.llm.marked_sentences import ANNOTATED_SENTENCES

TEXT_FRAGMENTS = [
    *"a@.1 -+(",
    "b.c",
    "255",
    "256",
    "007.",
    "1.2.",
    "+49 30 ",
    "41111111",
    "11111111",
    "é٣",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_default_model(spark)


def random_model(seed):
    rng = np.random.default_rng(seed)
    model = SemiMarkovCrf.untrained(("one", "two"))
    model.weights[:], model.transitions[:] = rng.normal(
        -0.03, 0.3, model.weights.shape
    ), rng.normal(size=(3, 3))
    model.transitions[0, 0] = 0
    return model


def score_all_labellings(model, lattice):
    """Return the score of every possible labelling of the lattice, keyed by its entities."""
    segments = lattice.segments()
    scores = dict(
        zip(zip(*segments), model.scores(lattice.features(*segments)).astype(float))
    )

    def extend(token, prev_label, score, entities):
        if token == len(lattice.position):
            yield entities, score
            return
        yield from extend(
            token + 1, 0, score + model.transitions[prev_label, 0], entities
        )
        for (first, last), label_scores in scores.items():
            for label, segment_score in enumerate(
                label_scores if first == token else (), 1
            ):
                step_score = segment_score + model.transitions[prev_label, label]
                yield from extend(
                    last + 1,
                    label,
                    score + step_score,
                    (*entities, (first, last, label)),
                )

    return dict(extend(1, 0, 0.0, ()))


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert find_pattern_spans(text) == brute_force.pattern_spans(text)


@pytest.mark.parametrize("seed", range(15))
def test_decode_returns_highest_scoring_labelling(seed):
    model = random_model(seed)
    lattice = Lattice([("Dr. Ab 12-x", 0, 11), ("k 9", 0, 3)])
    labellings = score_all_labellings(model, lattice)
    assert tuple(model.decode(lattice)) == max(labellings, key=labellings.get)


@pytest.mark.parametrize("block_tokens", [1, 7, 16])
def test_decode_is_independent_of_block_size(monkeypatch, block_tokens):
    text = " ".join(
        generate_synthetic_example(Random(seed))["text"] for seed in range(12)
    )
    model = random_model(1)
    lattice = Lattice([(text, 0, 200), ("", 0, 0), (text, 210, len(text))])
    expected = model.decode(lattice)
    monkeypatch.setattr(crf, "TOKENS_PER_BLOCK", block_tokens)
    assert model.decode(lattice) == expected != []


def test_gradient_matches_finite_differences():
    model = random_model(0)
    lattice = Lattice([("Ab 12-x", 0, 7), ("k 9", 0, 3)])
    true_entities = ((1, 1, 2), (2, 4, 1), (7, 7, 1))
    rows, weight_grad, transition_grad = model.gradient(lattice, list(true_entities))

    def numerical_grad(parameters, index):
        log_likelihoods = []
        for step in (0.01, -0.02):
            parameters[index] += step
            scores = score_all_labellings(model, lattice)
            log_likelihoods.append(
                scores[true_entities] - np.logaddexp.reduce(list(scores.values()))
            )
        parameters[index] += 0.01
        return pytest.approx((log_likelihoods[0] - log_likelihoods[1]) / 0.02, abs=2e-3)

    assert all(
        weight_grad[i, 0] == numerical_grad(model.weights, (rows[i], 0))
        for i in range(0, len(rows), 15)
    )
    assert all(
        transition_grad[index] == numerical_grad(model.transitions, index)
        for index in list(np.ndindex(3, 3))[1:]
    )


def test_held_out_examples_are_labelled_with_exact_boundaries(model):
    rng = Random("held out")
    expected = set()
    predicted = set()
    for i, example in enumerate(generate_synthetic_example(rng) for _ in range(500)):
        lattice = Lattice([(example["text"], 0, len(example["text"]))])
        expected |= {(i, *span.values()) for span in example["spans"]}
        for first, last, label in model.decode(lattice):
            predicted.add(
                (i, model.kinds[label - 1], lattice.starts[first], lattice.ends[last])
            )
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


def test_redacts_handwritten_sentences(spark, model):
    expected = {
        "Write to ann.lee@mail.example or call +44 20 7946 0000.": "Write to [EMAIL] or call [PHONE].",
        "🙂 from 192.0.2.7, paid with 4111 1111 1111 1111": "🙂 from [IP], paid with [CARD]",
        "We met Dr. Imogen Quarry at 221 Baker Street yesterday.": "We met Dr. [PERSON] at [ADDRESS] yesterday.",
        "I am imogen [at] mail [dot] com or on (415) 555-0132 now": "I am [MAILBOX] or on [TELEPHONE] now",
        "Then set password=9f8e7d6c5b4a39281 and restart.": "Then set password=[SECRET] and restart.",
        "both +1 (415) 555-0132 4111111111111111 here": "both [TELEPHONE] [ACCOUNT] here",
        "overlap 4111111111111111@mail.example ends": "overlap [EMAIL] ends",
    }
    non_pii_texts = [
        "Under the Example License, Version 2.0.",
        "In 1998 about 1,200 people paid $15.50 on 2024-03-15.",
    ]
    redacted_df = redact_pii(
        documents(spark, [*expected, *non_pii_texts, *EDGE_CASE_TEXTS]), model
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *expected.values(),
        *non_pii_texts,
        *EDGE_CASE_TEXTS,
    ]


def test_secrets_and_names_are_fully_redacted(spark, model):
    expected = {
        "password=Tr0ub4dor&3!x": "password=[SECRET]",
        "password: correct-horse-battery-staple": "password: [SECRET]",
        "Dr. Mary O'Brien-Smith": "Dr. [PERSON]",
        "Mr. Jan van der Berg": "Mr. [PERSON]",
        **{
            f"key={'7' * digits}{'9f8e' * 12}": "key=[SECRET]"
            for digits in (200, 256, 5000)
        },
    }
    redacted_df = redact_pii(documents(spark, list(expected)), model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )


def test_detects_exact_spans_in_non_template_sentences(spark, model):
    texts = [re.sub("[«»]", "", sentence) for sentence in ANNOTATED_SENTENCES]
    expected = {
        (i, value)
        for i, sentence in enumerate(ANNOTATED_SENTENCES)
        for value in re.findall("«(.*?)»", sentence)
    }
    rows = with_pii_spans(documents(spark, texts), model).collect()
    predicted = {
        (row.doc_id, row.text[span.start : span.end])
        for row in rows
        for span in row.pii_spans
    }
    assert len(predicted & expected) >= 0.8 * max(len(predicted), len(expected))


def test_tie_breaking_prefers_no_entity_then_first_entity_type():
    model = SemiMarkovCrf.untrained(("one", "two"))
    lattice = Lattice([("word", 0, 4)])
    assert model.decode(lattice) == []
    model.weights[:] = 1
    assert model.decode(lattice) == [(1, 1, 1)]


def test_redaction_handles_whitespace_variants(spark, model):
    # The name and email address are synthetic.
    templates = {
        "We met Dr.{}Imogen Quarry": "We met Dr.{}[PERSON]",
        "my name{}is Imogen Quarry": "my name{}is [PERSON]",
        "imogen at mail{}dot com": "[MAILBOX]",
    }
    spaces = (" ", "\n", "\t", "\N{NO-BREAK SPACE}", "\r\n")
    expected = {
        text.format(space): redacted.format(space)
        for text, redacted in templates.items()
        for space in spaces
    }
    redacted_df = redact_pii(documents(spark, list(expected)), model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )


def test_learns_and_detects_entities_without_cues(spark):
    # The project and its name are fictional.
    rng = Random(5)
    prefixes = [random_text(rng, 4) + " project " for _ in range(200)]
    rows = [
        (f"{text}Heron {random_text(rng, 4)}", [("project", len(text), len(text) + 5)])
        for text in prefixes
    ]
    model = fit_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA), ("project",))
    prefix = random_text(rng, 5000) + " project "
    [row] = with_pii_spans(
        documents(spark, [f"{prefix}Heron is late"]), model
    ).collect()
    assert row.pii_spans == [("project", len(prefix), len(prefix) + 5, True)]


def test_handles_long_adversarial_and_duplicate_rows(spark, model):
    long_texts = [
        "a" * 1_200_000 + "@",
        "7" * 300_000,
        "9" * 5000 + ".1.1.1",
        "12, " * 6000,
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(f"{text} then x@mail.example" for text in long_texts)]
        ),
        *[(None, "1.2.3.4")] * 2,
    ]
    actual = with_pii_spans(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    expected = (
        [[]] * len(EDGE_CASE_TEXTS)
        + [["x@mail.example"]] * len(long_texts)
        + [["1.2.3.4"]] * 2
    )
    matched = [
        [
            row.text[span.start : span.end]
            for span in row.pii_spans
            if not span.is_learned
        ]
        for row in actual
    ]
    assert matched == expected
    assert (
        keeps_clashing_columns(actual)
        and with_pii_spans(documents(spark, []), model).collect() == []
    )


def test_learns_custom_entity_types_from_labels(spark):
    rows = [
        (f"see ticket T-{number} on page {number % 90}", [("ticket", 11, 17)])
        for number in range(1000, 1200)
    ]
    rows += [
        (None, None),
        ("misaligned 12345", [("ticket", 12, 14), ("unknown", 11, 16), None]),
    ]
    model = fit_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA), ("ticket",))
    [row] = with_pii_spans(
        documents(spark, ["page 7 closes T-8812 today"]), model
    ).collect()
    assert row.pii_spans == [("ticket", 14, 20, True)]
