"""Tests for per-section token attribution against a brute-force count."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from almoner.llm.token_counts import (
    ALLOCATION_RULES,
    SECTIONS_SCHEMA,
    sentence_sections,
    with_field_token_counts,
    with_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)


def count_tokens_brute_force(encoding, text, lengths, rule):
    """Return token counts per section (unassigned tokens last) and the number of tokens crossing a section boundary."""
    char_to_section = [
        i for i, length in enumerate(lengths) for _ in range(length or 0)
    ]
    char_to_section += [len(lengths)] * len(text)
    byte_to_char = [
        position for position, character in enumerate(text) for _ in character.encode()
    ]
    counts = [0] * (len(lengths) + 1)
    n_crossing = 0
    start = 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        overlaps = Counter(
            char_to_section[
                byte_to_char[start] : byte_to_char[start + len(token) - 1] + 1
            ]
        )
        counts[
            {
                "first": min(overlaps),
                "last": max(overlaps),
                "largest": max(overlaps, key=overlaps.get),
            }[rule]
        ] += 1
        n_crossing = n_crossing + (len(overlaps) > 1)
        start = start + len(token)
    return counts, n_crossing


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_random_section_counts_match_brute_force(
    spark, tokenizer, library_encoding, rule
):
    rng = Random(1)
    rows = [("no list at all", None), ("a null section", [None, ("b", 4)])]
    for text in [
        *EDGE_CASE_TEXTS,
        *(f"international {random_text(rng, 5)} 🙂語 understanding" for _ in range(40)),
    ]:
        lengths = rng.choices([None, -2, 0, 1, 2, 3, 5, 8, 30], k=rng.randint(0, 9))
        rows.append((text, [("part", length) for length in lengths]))
    df = spark.createDataFrame(rows, f"text string, parts {SECTIONS_SCHEMA}").coalesce(
        2
    )
    actual = with_token_counts(df, tokenizer, col("parts"), rule).collect()
    assert len(actual) == len(rows)
    for row in actual:
        lengths = [part and part.length for part in row.parts or []]
        counts, n_crossing = count_tokens_brute_force(
            library_encoding, row.text or "", lengths, rule
        )
        assert [
            *(section.n_tokens for section in row.sections),
            row.n_unassigned,
        ] == counts
        assert (row.n_tokens, row.n_crossing) == (sum(counts), n_crossing)


def test_sentence_sections_cover_edge_case_and_long_texts(spark, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "It goes on. " * 200_000]),
        *[(None, "One two. Three!\nFour")] * 2,
    ]
    counts_df = with_token_counts(
        with_clashing_columns(documents(spark, rows)), tokenizer, sentence_sections()
    )
    assert counts_df.filter(
        "n_tokens = aggregate(sections.n_tokens, 0L, (sum, n) -> sum + n)"
    ).count() == len(rows)
    duplicates = counts_df.filter("doc_id IS NULL").collect()
    assert duplicates[0] == duplicates[1] and keeps_clashing_columns(duplicates)
    assert [section[1:] for section in duplicates[0].sections] == [
        (0, 9, 3),
        (9, 16, 3),
        (16, 20, 2),
    ]
    assert (
        with_token_counts(
            documents(spark, []), tokenizer, sentence_sections()
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("rule", "expected"), [("largest", [1, 1, 0]), ("first", [2, 0, 0])]
)
def test_token_spanning_two_fields_is_counted_once(spark, tokenizer, rule, expected):
    df = spark.sql(
        "SELECT 'the un' AS text, 'derstanding' AS answer, string(NULL) AS note"
    )
    fields = {"prompt": col("text"), "answer": col("answer"), "note": col("note")}
    [row] = with_field_token_counts(
        df, tokenizer, fields, separator="", rule=rule
    ).collect()
    assert {section.name: section.n_tokens for section in row.sections} == dict(
        zip(fields, expected)
    )
