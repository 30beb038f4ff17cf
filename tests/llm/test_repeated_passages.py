"""Tests for suffix arrays against naive sorting, and for passage deduplication against a brute-force window set."""

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almoner.llm import repeated_passages
from almoner.llm.repeated_passages import with_repeats_removed
from almoner.llm.suffix_arrays import permuted_lcp_array, suffix_array
from tests.llm.brute_force import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"\xff", b"ab", b"aab", b"abaababaabaab"]), max_size=60
).map(b"".join)


@settings(max_examples=300)
@given(st.binary(max_size=60) | repetitive_bytes)
@example(b"mississippi")
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[left:], text[right:]]))
        for left, right in zip([len(text), *expected], expected)
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


def test_suffix_array_with_large_reduced_alphabet():
    text = Random(3).randbytes(150_000)
    text += text[500:900]
    expected = sorted(range(len(text)), key=lambda start: text[start : start + 420])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def assert_matches_brute_force(rows, corpus, length=100):
    actual = [
        ([tuple(span) for span in row.removed_spans], row.kept_bytes)
        for row in sorted(rows)
    ]
    assert actual == remove_repeats(corpus, length)


@pytest.mark.parametrize("length", [100, 16])
def test_handles_duplicates_overlaps_and_edge_cases(spark, length):
    rng = Random(4)
    source = random_text(rng, 1500)
    hex_text = rng.randbytes(200).hex()
    corpus = [
        *EDGE_CASE_TEXTS,
        source,
        source,
        "z" * 700,
        "é🙂" * 300,
        hex_text,
        random_text(rng, 160_000) + source[:300],
    ]
    corpus += [
        f"<{hex_text[: length - 1]}>",
        f"é{hex_text[1 : length + 1]}é",
        f"è{hex_text[1 : length + 1]}è",
    ]
    corpus += [hex_text[:length] + gap + hex_text[-length:] for gap in ("", "|")] + [
        hex_text[200:260],
        hex_text[260:320],
    ]
    for _ in range(60):
        starts = [rng.randrange(len(source)) for _ in range(4)]
        corpus.append(
            "".join(
                source[start : start + rng.randint(60, 400)]
                + random_text(rng, start % 3)
                for start in starts
            )
        )
    actual = with_repeats_removed(
        with_clashing_columns(documents(spark, corpus)), length
    ).collect()
    assert_matches_brute_force(actual, corpus, length)
    assert keeps_clashing_columns(actual)


def test_passage_shared_by_all_documents_is_split_into_small_shards(
    spark, as_if_large, monkeypatch
):
    rng = Random(5)
    max_shard_sizes = []
    original_fn = repeated_passages._in_small_shards
    passage = random_text(rng, 25)
    corpus = [random_text(rng, 15) + passage + random_text(rng, 15) for _ in range(300)]

    def record_max_shard_size(*args):
        passages_df = original_fn(*args)
        max_shard_sizes.append(
            max(
                size
                for _, size in passages_df.groupBy("shard")
                .agg(F.sum(F.length("content")))
                .collect()
            )
        )
        return passages_df

    monkeypatch.setattr(repeated_passages, "_in_small_shards", record_max_shard_size)
    assert_matches_brute_force(
        with_repeats_removed(documents(spark, corpus), shard_bytes=2000).collect(),
        corpus,
    )
    assert max_shard_sizes[0] < 6000


def test_handles_large_periodic_texts_and_many_repeats(spark):
    rng = Random(7)
    line = random_text(rng, 20)
    patterns = ["=", "ab", "é🙂", "-" * 50 + "+", rng.randbytes(20).hex()]
    corpus = [
        "=" * 5_000_000,
        "abc" * 1_700_000,
        "".join(f"{rng.random()}{line}" for _ in range(20_000)),
    ]
    corpus += [
        "".join(rng.choice(patterns) * rng.randint(1, 150) for _ in range(8))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        with_repeats_removed(documents(spark, corpus)).drop("text").collect(), corpus
    )


@pytest.mark.parametrize("pattern", ["=", "abc", "0123456789" * 6 + "|"])
def test_anchor_count_is_bounded_for_periodic_text(pattern):
    batch = pa.record_batch(
        {"id": [1], "text_hash": [1], "text": [pattern * (1_000_000 // len(pattern))]}
    )
    assert sum(map(len, repeated_passages._group_windows_by_anchor(100, [batch]))) < 10


def test_skewed_id_with_map_column_is_treated_as_one_document(spark, as_if_large):
    df = spark.range(201).selectExpr(
        "sign(id) AS doc_id", "repeat('ab', 60) AS text", "map('a', 'b') AS tags"
    )
    actual = (
        with_repeats_removed(df).selectExpr("length(kept_bytes)", "tags.a").collect()
    )
    assert sorted(actual) == [(0, "b")] * 200 + [(2, "b")]


def test_handles_duplicate_rows_shared_and_null_ids_and_empty_input(spark):
    text = Random(6).randbytes(60).hex()
    rows = [
        (None, text),
        (1, f"{text}."),
        (1, f"{text}."),
        (2, f"-{text[::-1]}"),
        (2, f"+{text[::-1]}"),
    ]
    actual = with_repeats_removed(documents(spark, rows)).collect()
    sizes = sorted((row.doc_id or 0, len(row.kept_bytes)) for row in actual)
    assert sizes == [(0, 0), (1, 121), (1, 121), (2, 1), (2, 121)]
    assert with_repeats_removed(documents(spark, [])).collect() == []
