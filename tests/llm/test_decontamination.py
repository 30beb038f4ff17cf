"""Test the Wu-Manber search against brute-force sliding-window matching."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from almoner.llm.decontamination import (
    BLOCK_BYTES,
    BenchmarkIndex,
    drop_contaminated,
    with_benchmark_hits,
)
from tests.llm.brute_force import benchmark_hits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
    words_of,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"

texts = st.lists(
    st.sampled_from(["a ", "A,", "b_", "É ", "é ", "abcdefghi ", "abcdefghj "]),
    max_size=30,
).map("".join)


def hit_words(spans):
    assert all(left["end"] < right["start"] for left, right in zip(spans, spans[1:]))
    return {
        position for span in spans for position in range(span["start"], span["end"])
    }


@given(
    st.lists(texts, min_size=1, max_size=12),
    st.lists(texts, max_size=4),
    st.integers(1, 7),
)
def test_index_hits_match_brute_force(batch, item_texts, window):
    items = [(str(item_id), text) for item_id, text in enumerate(item_texts)]
    actual = BenchmarkIndex(items, window).hits(pa.array(batch)).to_pylist()
    hits = [(hit_words(row["hit_spans"]), sorted(row["item_ids"])) for row in actual]
    assert hits == benchmark_hits(batch, items, window)


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 300], ids=["one block", "several blocks"]
)
def test_detects_contamination_in_edge_case_and_long_texts(spark, block_bytes):
    rng = Random(2)
    long_item = random_text(rng, 60).split()
    items = [(10, " ".join(long_item)), (9, " ".join(long_item[5:17]))]
    items += [(9, "Short ONE"), (None, "é"), (3, None), (4, "?")]
    corpus = [
        *EDGE_CASE_TEXTS,
        "...".join(long_item[3:55]) + " short, one!",
        " ".join(long_item[:9]),
        " ".join(long_item[9:18]),
        (random_text(rng, 1000) + " ") * 300 + " ".join(long_item[-10:]),
    ]
    rows = [*enumerate(corpus), *[(None, "a short one")] * 2]
    benchmark_df = spark.createDataFrame(items * 2, BENCHMARK_SCHEMA)
    df = with_clashing_columns(documents(spark, rows))
    actual = with_benchmark_hits(df, benchmark_df, block_bytes=block_bytes).collect()
    assert (
        len(actual) == len(rows)
        and keeps_clashing_columns(actual)
        and sum(row.contaminated for row in actual) == 5
    )
    for row, (positions, item_ids) in zip(
        actual, benchmark_hits([row.text for row in actual], items)
    ):
        assert (hit_words(row.hit_spans), row.n_hit, row.item_ids) == (
            positions,
            len(positions),
            item_ids,
        )
        assert row.n_words == len(words_of(row.text))


def test_drops_only_contaminated_rows(spark):
    df = documents(spark, ["the answer is 42", "no", None])
    benchmark_df = spark.sql("SELECT 1 item_id, 'is 42' text")
    assert sorted(drop_contaminated(df, benchmark_df).collect()) == [
        (1, "no"),
        (2, None),
    ]
    assert drop_contaminated(df, benchmark_df.limit(0)).count() == 3
    assert drop_contaminated(df.limit(0), benchmark_df).collect() == []


@pytest.mark.parametrize(
    ("sieve_bits", "window"),
    [(22, 10), (22, 14), (3, 10)],
    ids=["roomy", "long", "saturated"],
)
def test_large_benchmark_uses_bounded_scans_and_no_driver_side_index(
    spark, monkeypatch, sieve_bits, window
):
    rng = Random(3)
    items = [
        (item_id, random_text(rng, rng.choice([2, 5, 9, 40]))) for item_id in range(400)
    ]
    corpus = [
        random_text(rng, 50) + f" {rng.choice(items)[1][: rng.randint(0, 300)]} " * 2
        for _ in range(200)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr("almoner.llm.large_benchmarks.MAX_SIEVE_BITS", sieve_bits)
    monkeypatch.delattr("almoner.llm.decontamination.BenchmarkIndex")
    df = documents(spark, corpus)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(2)
    actual = sorted(
        with_benchmark_hits(
            df.mapInArrow(count_rows, df.schema), benchmark_df, window, 100
        ).collect()
    )
    assert [
        (hit_words(row.hit_spans), row.item_ids) for row in actual
    ] == benchmark_hits(corpus, items, window)
    assert rows_read.value <= 3 * len(corpus)
