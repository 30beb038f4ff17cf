"""Integration tests for every LLM query and the corpus pipeline on the sample tables."""

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from almoner.expected import get_expected_sql
from almoner.llm import queries
from almoner.sources.scratch import materialize
from almoner.sources.tables import source_scan
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.datasets import write_tables
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    keeps_clashing_columns,
    with_clashing_columns,
    words_of,
)


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        sorted(
            source_scan(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )


@pytest.fixture(scope="module")
def result(spark, sample_dir, texts):
    def collect_sorted_rows(query):
        rows = sorted(query(spark, sample_dir).collect())
        assert [row.doc_id for row in rows] == list(texts)
        return rows

    return collect_sorted_rows


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def find_pii_missed_by_patterns(text, pattern_spans):
    """Yield spans for the sample's secrets and valid card numbers next to other digits. Invalid numbers are not PII."""
    for secret in re.finditer(
        r'(?i)(?<=password=)\w+|(?<=token = ")\w+|AKIA\w{16}', text
    ):
        yield f"secret:{secret.start()}:{secret.end()}"
    for number in re.finditer(r"\b[0-9]{16}\b", text):
        if (
            brute_force.pattern_spans(number[0])
            and ("card", *number.span()) not in pattern_spans
        ):
            yield f"account:{number.start()}:{number.end()}"


def test_personal_data(result, texts):
    entity_types = set()
    for row in result(queries.personal_data):
        pattern_spans = brute_force.pattern_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in pattern_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(
            ",".join(serialized_spans)
        ) and row.spans.startswith(",".join(serialized_spans))
        learned_spans = set(filter(None, row.spans.split(",")[len(serialized_spans) :]))
        assert learned_spans == set(
            find_pii_missed_by_patterns(texts[row.doc_id], pattern_spans)
        )
        entity_types.update(span.partition(":")[0] for span in learned_spans)
    assert "secret" in entity_types


def test_near_duplicates(result, texts):
    assert dict(result(queries.near_duplicates)) == brute_force.near_duplicate_classes(
        texts.items()
    )


def test_benchmark_overlap(spark, sample_dir, result, texts):
    hits = brute_force.benchmark_hits(
        texts.values(), source_scan(spark, sample_dir, "benchmark").collect()
    )
    assert any(words for words, _ in hits)
    for row, text, (words, items) in zip(
        result(queries.benchmark_overlap), texts.values(), hits
    ):
        assert row[1:] == (
            len(words_of(text)),
            len(words),
            len(items),
            sha256(",".join(items)),
            bool(words),
        )


def test_language_detection_on_held_out_documents(spark, sample_dir, result):
    labels = dict(
        source_scan(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = result(queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_token_round_trip_and_counts(result, texts, library_encoding):
    for row, count_row in zip(
        result(queries.token_round_trip), result(queries.sentence_token_counts)
    ):
        ids = library_encoding.encode_ordinary(texts[row.doc_id])
        assert row[1:] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(texts[row.doc_id]),
        )
        assert count_row.n_tokens == sum(count_row.section_tokens) == len(ids)


def test_shuffled_shards(result, texts):
    rows = result(queries.shuffled_shards)
    assert sorted(row.slot * 16 + row.shard for row in rows) == list(range(len(texts)))
    assert [row[1:3] for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in map(str.encode, texts.values())
    ]


def test_archived_pages(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        get_expected_sql(queries.archived_pages),
        sample_dir,
    )


def test_archived_pages_with_duplicate_payloads(spark, tmp_path):
    bodies = [None, "", "x" * 999, "é" * 500, "é" * 501, "<p>made up</p>" * 900]
    pages = [(page_id, bodies[page_id * page_id % 11 % 6]) for page_id in range(-5, 40)]
    pages_df = spark.createDataFrame(pages, "page_id bigint, html string").selectExpr(
        "*", "'http://site.example' AS url"
    )
    assert_rows_equal(
        queries.archived_pages(spark, write_tables(tmp_path, pages=pages_df)),
        brute_force.archive_records(pages),
    )


def test_repeated_passages(result, texts):
    for row, (spans, kept_bytes) in zip(
        result(queries.repeated_passages), brute_force.remove_repeats(texts.values())
    ):
        size = len(texts[row.doc_id].encode())
        assert row[1:] == (size, size - len(kept_bytes), len(spans), sha256(kept_bytes))


def test_toxicity_of_held_out_documents(spark, sample_dir, result):
    labels = dict(
        source_scan(spark, sample_dir, "labels").select("doc_id", "toxic").collect()
    )
    rows = result(queries.toxic_passages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    clean, toxic = (
        [row.predicted for row in held_out if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert sum(toxic) >= 0.8 * len(toxic) > 0 and sum(clean) <= 0.05 * len(clean)


def test_importance_sample(spark, sample_dir, result, texts):
    targets = [
        row.text for row in source_scan(spark, sample_dir, "benchmark").collect()
    ]
    assert_rows_equal(
        result(queries.importance_sample),
        brute_force.importance_sample(texts.items(), targets),
    )


def test_pipeline_deduplicates_decontaminates_and_redacts(
    spark, tiny_dir, library_encoding
):
    texts = dict(
        source_scan(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    hits = brute_force.benchmark_hits(
        texts.values(), source_scan(spark, tiny_dir, "benchmark").collect()
    )
    uncontaminated_ids = {
        doc_id for doc_id, (words, _) in zip(texts, hits) if not words
    }
    expected_ids = uncontaminated_ids & set(
        brute_force.near_duplicate_classes(texts.items()).values()
    )
    rows = corpus_pipeline.run(spark, tiny_dir).collect()
    output_ids = {row.doc_id for row in rows}
    assert len(rows) == len(
        output_ids
    ) and output_ids <= expected_ids < uncontaminated_ids < set(texts)
    assert all(
        len(set(words_of(texts[doc_id]))) < 5 for doc_id in expected_ids - output_ids
    )
    assert any(row.text != texts[row.doc_id] for row in rows)
    for row in rows:
        assert not brute_force.pattern_spans(row.text) and row.n_chars == len(row.text)
        assert row.token_ids == library_encoding.encode_ordinary(row.text)


LONG_TEXT = "a very long text " * 70_000 + "by x@mail.example"


@pytest.mark.parametrize(
    "corpus",
    [[*EDGE_CASE_TEXTS, "mail me: x@mail.example", LONG_TEXT] * 2, []],
    ids=["odd", "empty"],
)
def test_stages_handle_edge_cases_and_preserve_columns(spark, tiny_dir, corpus):
    rows = [(None, text, None, None, None) for text in corpus]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, source_scan(spark, tiny_dir, "documents").schema)
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, tiny_dir))
    actual = docs_df.collect()
    expected_texts = {
        text.replace("x@mail.example", "[EMAIL]")
        for text in corpus
        if any(map(str.isalpha, text or ""))
    }
    assert sorted(row.text for row in actual) == sorted(
        expected_texts
    ) and keeps_clashing_columns(actual)
