"""Test prefix hashes against direct character comparison."""

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from almoner.llm.fingerprints import (
    PrefixHashes,
    longest_common_extension,
    compare_texts,
    spans_equal,
    with_fingerprints,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)

texts = st.text("a\x00🙂", max_size=12)


@given(st.lists(st.tuples(texts, texts, texts, texts), min_size=1, max_size=6))
def test_longest_common_extensions(rows):
    left = PrefixHashes(pa.array([row[0] + row[1] for row in rows]))
    right = PrefixHashes(pa.array([row[2] + row[3] for row in rows]))
    left_starts, right_starts = (
        np.array([len(row[side]) for row in rows]) for side in (0, 2)
    )
    expected = [len(commonprefix([row[1], row[3]])) for row in rows]
    assert list(left.common_extensions(left_starts, right, right_starts)) == expected


def test_fingerprints_match_iff_texts_are_equal(spark):
    # The Thue-Morse word and its complement collide under every polynomial hash modulo 2**64.
    thue_morse_texts = [
        "".join(alphabet[i.bit_count() % 2] for i in range(4096))
        for alphabet in ("ab", "ba")
    ]
    corpus = [
        *EDGE_CASE_TEXTS,
        *thue_morse_texts,
        "x" * 600_000 + "y",
        "x" * 600_000 + "z",
    ]
    actual = with_fingerprints(
        with_clashing_columns(documents(spark, corpus + corpus[::-1]))
    ).collect()
    assert len(actual) == 2 * len(corpus) and keeps_clashing_columns(actual)
    assert len({(row.text or "", row.fingerprint) for row in actual}) == len(corpus) - 1
    assert len({row.fingerprint for row in actual}) == len(corpus) - 1
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_compare_texts_returns_common_prefix_suffix_and_similarity(spark):
    pairs = [
        ("the 🙂 cat sat", "the 🙂 dog sat"),
        ("aaaa", "aaaaaaaa"),
        (None, ""),
        ("abc", None),
    ]
    df = spark.createDataFrame(pairs, "text string, other string").coalesce(1)
    actual = [
        row[0] for row in df.select(compare_texts("text", "other", "text")).collect()
    ]
    assert [vs_other[2:] for vs_other, _ in actual] == [
        (6, 4, 10 / 13),
        (4, 0, 0.5),
        (0, 0, 1.0),
        (0, 0, 0.0),
    ]
    assert all(
        vs_self.likeness == 1 and vs_self.fingerprint == vs_self.other_fingerprint
        for _, vs_self in actual
    )


def test_similarity_counts_blocks_after_mismatches_and_is_symmetric(spark):
    rng = Random(1)
    text = random_text(rng, 500)
    others = [
        f"<{text[1:-1]}>",
        f"<{text[1:900]}inserted 🙂{text[900:-1]}>",
        random_text(rng, 500),
        text[:70],
        "",
    ]
    others += [
        text[:i] + random_text(rng, 3) + text[i + 30 :].replace("ab", "ba")
        for i in range(0, 3000, 250)
    ]
    df = spark.createDataFrame(
        [(text, other) for other in others], "text string, other string"
    ).coalesce(1)
    actual_df = df.select(
        compare_texts("text", "other")[0].likeness,
        compare_texts("other", "text")[0].likeness,
    )
    assert actual_df.collect() == [
        (brute_force.likeness(text, other),) * 2 for other in others
    ]
    assert [round(brute_force.likeness(text, other), 1) for other in others[:3]] == [
        1,
        1,
        0,
    ]


def test_compares_spans_at_arbitrary_offsets(spark):
    df = spark.sql(
        "SELECT 'bandana' AS text, 'banana' AS other, explode(array(4, 1, 7, 99, -1, NULL)) AS start"
    )
    span_args = "text", col("start"), "other", lit(1)
    actual = df.select(
        longest_common_extension(*span_args), spans_equal(*span_args, lit(3))
    ).collect()
    assert actual == [(3, True), (2, False), *[(0, False)] * 4]
