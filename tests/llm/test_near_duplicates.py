"""Test Order MinHash clustering against brute-force pairwise alignment."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm import near_duplicates
from almoner.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from almoner.llm.order_minhash import OrderMinHash, banded_edit_distance
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    random_words,
    with_clashing_columns,
)

sequences = st.lists(st.integers(0, 2), max_size=40)


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    return " ".join(words)


def moved(rng, parts):
    parts = list(parts)
    parts.insert(rng.randrange(len(parts)), parts.pop(rng.randrange(len(parts))))
    return parts


@pytest.fixture
def aligned(monkeypatch):
    """Record the number of distinct pairs aligned at each step."""
    counts, original = [], near_duplicates._aligned

    def spy(pairs, *args):
        counts.append(pairs.distinct().count())
        return original(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", spy)
    return counts


@settings(max_examples=200)
@given(sequences, sequences)
def test_banded_edit_distance_is_exact_within_band(left, right):
    distance = (
        len(left) + len(right) - 2 * brute_force.longest_common_subsequence(left, right)
    )
    actual = [
        banded_edit_distance(np.array(left), np.array(right), distance + slack)
        for slack in (-2, -1, 0, 1, 9)
    ]
    assert actual == [distance - 1, distance, distance, distance, distance]


@settings(max_examples=200)
@given(*[st.lists(st.sampled_from("abcd"), min_size=1, max_size=30)] * 3)
def test_distances_satisfy_triangle_inequality(centre, left, right):
    texts = pa.array([" ".join(words) for words in (centre, centre, left, right)])
    to_left, to_right = (
        OrderMinHash(shingle_words=1).distances(texts[:2], texts[2:]).to_pylist()
    )
    assert abs(to_left - to_right) <= len(left) + len(
        right
    ) - 2 * brute_force.longest_common_subsequence(left, right)


def test_signatures_and_alignment_are_order_sensitive():
    rng = Random(7)
    minhash = OrderMinHash(signatures=400)
    parts = [random_text(rng, 200) for _ in range(8)]
    text = " ".join(parts)
    reordered = " ".join(parts[::-1])
    texts = pa.array([text, edited(rng, text, 8), reordered])
    original_sigs, edited_sigs, reordered_sigs = (
        set(sketch["signatures"]) for sketch in minhash.sketch(texts).to_pylist()
    )
    assert (
        len(original_sigs & edited_sigs) > 280
        and len(original_sigs & reordered_sigs) < 20
    )
    assert minhash.are_similar(pa.array([text] * 3), texts).to_pylist() == [
        True,
        True,
        False,
    ]


def test_similarity_threshold_is_inclusive():
    words = random_words(Random(8), 154)
    truncated = pa.array([" ".join(words[:104]), " ".join(words[:103])])
    assert OrderMinHash().are_similar(
        pa.array([" ".join(words)] * 2), truncated
    ).to_pylist() == [True, False]


def test_threshold_of_eight_ninths_matches_jaccard_index_of_four_fifths():
    words = random_words(Random(8), 104)
    minhash = OrderMinHash(threshold=8 / 9)
    truncated = pa.array([" ".join(words[:84]), " ".join(words[:83])])
    assert minhash.are_similar(
        pa.array([" ".join(words)] * 2), truncated
    ).to_pylist() == [True, False]


def test_long_text_is_similar_only_if_small_fraction_is_moved():
    words = random_words(Random(14), 30_000)
    rotated = pa.array(
        [" ".join(words[shift:] + words[:shift]) for shift in (5900, 6100)]
    )
    assert OrderMinHash().are_similar(
        pa.array([" ".join(words)] * 2), rotated
    ).to_pylist() == [True, False]


@pytest.mark.parametrize(("shingle_words", "percent"), [(5, 3), (2, 9)])
def test_clusters_copies_with_scattered_edits_but_not_shared_boilerplate(
    spark, shingle_words, percent
):
    rng, corpus = Random(15), []
    boilerplate = random_words(rng, 100)
    for _ in range(60):
        words = boilerplate + random_words(rng, 200)
        edit_positions = rng.sample(range(300), 3 * percent)
        corpus += [
            " ".join(words),
            " ".join(
                "changed" if i in edit_positions else word
                for i, word in enumerate(words)
            ),
        ]
    clusters = cluster_near_duplicates(
        documents(spark, corpus), OrderMinHash(shingle_words=shingle_words)
    )
    assert dict(clusters.collect()) == {
        doc_id: doc_id // 2 * 2 for doc_id in range(120)
    }


def test_matches_brute_force_on_variants_edit_chains_and_edge_cases(spark):
    rng = Random(9)
    long_text = random_text(rng, 45_000)
    corpus = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "two, WORDS!",
        "la " * 100,
        "la " * 90,
        long_text,
        edited(rng, long_text, 50),
    ]
    for _ in range(12):
        base_text = random_text(rng, rng.randint(30, 200))
        corpus += [
            edited(rng, base_text, rng.randint(1, 10))
            for _ in range(rng.randint(2, 25))
        ]
    revision = random_text(rng, 120)
    corpus += [revision := edited(rng, revision, 4) for _ in range(40)]
    rng.shuffle(corpus)
    expected = brute_force.near_duplicate_classes(enumerate(corpus))
    assert 40 < len(set(expected.values())) < len(corpus) - 60
    assert sorted(
        cluster_near_duplicates(documents(spark, corpus)).collect()
    ) == sorted(expected.items())


def test_skewed_buckets_need_few_alignments_and_miss_no_matches(
    spark, as_if_large, aligned
):
    rng = Random(10)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 100)
    corpus = [original] * 200 + [edited(rng, original, 1) for _ in range(200)]
    corpus += [f"{boilerplate} {random_text(rng, 28)}" for _ in range(200)]
    corpus.append(edited(rng, corpus[-1], 1))
    clusters = dict(cluster_near_duplicates(documents(spark, corpus)).collect())
    assert [clusters[doc_id] for doc_id in range(len(corpus))] == [0] * 400 + [
        *range(400, 600),
        599,
    ]
    assert sum(aligned) < 8 * len(corpus)


def test_large_clusters_of_reordered_passages_avoid_all_pairs_alignment(spark, aligned):
    rng = Random(12)
    first = random_text(rng, 150)
    second = random_text(rng, 150)
    corpus = [
        edited(rng, text, 1)
        for text in (f"{first} {second}", f"{second} {first}")
        for _ in range(200)
    ]
    clusters = dict(cluster_near_duplicates(documents(spark, corpus)).collect())
    assert [clusters[doc_id] for doc_id in range(len(corpus))] == [0] * 200 + [
        200
    ] * 200
    assert sum(aligned) < 20 * len(corpus)


def test_distance_pruning_misses_no_matches(spark, as_if_large, monkeypatch):
    # The separator gives every permutation of the passages the same shingles, so all texts share one bucket and every cell.
    rng = Random(13)
    separator = f" {random_text(rng, 4)} "
    permutations = [[random_text(rng, 6) for _ in range(12)]]
    for i in range(60):
        permutations.append(
            moved(rng, rng.choice(permutations))
            if i % 10
            else rng.sample(permutations[0], 12)
        )
    corpus = [separator.join(["", *passages, ""]) for passages in permutations]
    expected = brute_force.near_duplicate_classes(enumerate(corpus))
    assert 3 < len(set(expected.values())) < 10

    monkeypatch.setattr(near_duplicates, "CROWD_MEMBERS", 0)
    clusters = cluster_near_duplicates(
        documents(spark, corpus), OrderMinHash(sampled=1, signatures=1)
    )
    assert dict(clusters.collect()) == expected


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text = random_text(Random(11), 100)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, f"{text} more"),
        (5, "other"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert {row[:2] for row in deduplicated} == {
        (5, text),
        (5, "other"),
        (None, "alone"),
        (8, None),
    }
    assert len(deduplicated) == 4 and keeps_clashing_columns(deduplicated)


def test_deduplicates_heavily_repeated_row_with_map_column(spark, as_if_large):
    df = spark.range(201).selectExpr(
        "bigint(id > 0) AS doc_id", "string(id > 0) AS text", "map('a', 'b') AS tags"
    )
    assert sorted(drop_near_duplicates(df).collect()) == [
        (0, "false", {"a": "b"}),
        (1, "true", {"a": "b"}),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
