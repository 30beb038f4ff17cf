"""Benchmark decontamination: find documents that overlap a benchmark to keep test data out of the training set."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    expr,
    lit,
    sha2,
    struct,
)

from almoner.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from almoner.llm.large_benchmarks import iter_item_windows, find_hits_by_join
from almoner.llm.tasks import (
    batch_udf,
    make_temp_column_names,
    whole_text,
    with_struct_fields,
)
from almoner.llm.words import TokenizedTexts
from almoner.llm.wu_manber import PatternTable
from almoner.operators.bloom import split_by_bloom_filter
from almoner.operators.reshape import with_column_computed_once, union_all
from almoner.operators.skew import salted_join
from almoner.sources.scratch import materialize, materialize_result

WINDOW_WORDS = 10

# Broadcast threshold on benchmark size. The search tables can be up to about 30 times larger than the benchmark.
BLOCK_BYTES = 2 << 20

HITS_SCHEMA = "struct<n_words: bigint, hit_spans: array<struct<start: int, end: int>>, item_ids: array<string>>"


class BenchmarkIndex:
    """Search index over the word windows of benchmark items, with one pattern table per window length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = TokenizedTexts(pa.array([text for _, text in items], pa.string()))
        self._tables = []
        for length, starts in iter_item_windows(words, window):
            window_keys = (
                words.hashes[starts[:, None] + np.arange(length)]
                .view(f"V{8 * length}")
                .ravel()
            )
            _, first_indices, pattern_ids, counts = np.unique(
                window_keys, return_index=True, return_inverse=True, return_counts=True
            )
            items_by_pattern = (
                np.searchsorted(words.offsets, starts[np.argsort(pattern_ids)], "right")
                - 1
            )
            self._tables.append(
                (
                    PatternTable(words, starts[first_indices], length),
                    lengths_to_offsets(counts),
                    items_by_pattern,
                )
            )

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return each text's benchmark matches as a ``HITS_SCHEMA`` struct."""
        words = TokenizedTexts(texts)
        item_count = max(1, len(self._item_ids))
        # Pad each text by one position so that spans from adjacent texts do not merge.
        padded_offsets = words.offsets + np.arange(len(texts) + 1)
        hit_mask = np.zeros(padded_offsets[-1], bool)
        match_keys = np.zeros(0, np.int64)
        for table, item_offsets, items in self._tables:
            for positions, patterns in table.search(words):
                rows = np.searchsorted(words.offsets, positions, "right") - 1
                in_bounds = positions + table.length <= words.offsets[rows + 1]
                hit_mask[
                    (positions + rows)[in_bounds, None] + np.arange(table.length)
                ] = True
                rows, patterns = np.divmod(
                    np.unique((rows * len(items) + patterns)[in_bounds]), len(items)
                )
                counts = item_offsets[patterns + 1] - item_offsets[patterns]
                new_keys = (
                    np.repeat(rows, counts) * item_count
                    + items[concat_ranges(item_offsets[patterns], counts)]
                )
                match_keys = np.union1d(match_keys, new_keys)

        boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False))
        span_offsets = np.searchsorted(boundaries[::2], padded_offsets)
        spans = (
            boundaries.reshape(-1, 2)
            - np.repeat(padded_offsets[:-1], np.diff(span_offsets))[:, None]
        ).astype(np.int32)
        rows, matched_items = np.divmod(match_keys, item_count)
        return struct_array(
            n_words=np.diff(words.offsets),
            hit_spans=list_array(
                span_offsets, struct_array(start=spans[:, 0], end=spans[:, 1])
            ),
            item_ids=list_array(
                np.searchsorted(rows, np.arange(len(texts) + 1)),
                self._item_ids.take(matched_items),
            ),
        )


def with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with every match of a word window from ``benchmark`` (``item_id``, ``text``).

    A window is an n-gram of ``window`` words from an item; a shorter item with at least one word is a single window.
    Adds ``n_words``; ``hit_spans``, the merged ranges of matched words (zero-based, end exclusive); ``n_hit``, the
    number of matched words; ``item_ids``, the distinct ids of the matched items, sorted as strings; and
    ``contaminated``. Null or empty text on either side has no words, items with the same id count as one, and a
    null ``item_id`` is reported as an empty string.

    A benchmark of up to ``block_bytes`` is broadcast, which avoids a shuffle. A larger one stays distributed; see
    ``large_benchmarks``. In both cases the documents are searched once.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, whole_text().alias("text"))
    benchmark_bytes = (
        items.agg(expr("sum(octet_length(item_id) + octet_length(text) + 1L)")).first()[
            0
        ]
        or 0
    )
    [hits_column] = make_temp_column_names(documents, "hits")
    if benchmark_bytes <= block_bytes:
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(items.collect(), window)
        )
        search_udf = batch_udf(
            lambda texts: broadcast_index.value.hits(texts), HITS_SCHEMA, 1 << 20
        )
        annotated = with_column_computed_once(
            documents, hits_column, search_udf(whole_text())
        )
    else:
        annotated = _with_joined_hits(
            documents, hits_column, items, window, benchmark_bytes
        )

    hits = col(hits_column)
    n_hit = aggregate(
        hits["hit_spans"],
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    summary = hits.withField(
        "item_ids", array_sort(array_distinct(hits["item_ids"]))
    ).withField("n_hit", n_hit)
    return (
        with_struct_fields(annotated, summary)
        .withColumn("contaminated", col("n_hit") > 0)
        .drop(hits_column)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which ``with_benchmark_hits`` finds a match, leaving the others unchanged."""
    annotated = with_benchmark_hits(
        documents.select(struct("*").alias("row"), "text"), benchmark, window
    )
    return annotated.filter("NOT contaminated").select("row.*")


def _with_joined_hits(
    documents: DataFrame,
    hits_column: str,
    items: DataFrame,
    window: int,
    benchmark_bytes: int,
) -> DataFrame:
    """Add a ``HITS_SCHEMA`` column for a large benchmark. A Bloom filter lets most unmatched rows skip the shuffle."""
    digest = sha2(whole_text(), 256).alias("digest")
    texts = documents.select(digest, whole_text().alias("text"))
    hits = materialize_result(
        documents.sparkSession,
        lambda: find_hits_by_join(texts, items, window, benchmark_bytes),
    )
    keyed_df = with_column_computed_once(
        documents.select(struct("*").alias("row"), "text"), "digest", digest
    ).drop("text")
    candidate_df, clean_df = split_by_bloom_filter(keyed_df, hits, "digest")
    keyed_df = union_all(
        salted_join(materialize(candidate_df), hits, ["digest"], "left"), clean_df
    )
    n_words = batch_udf(
        lambda batch: pa.array(np.diff(TokenizedTexts(batch).offsets)), "bigint"
    )(whole_text("row.text"))
    array_columns = (
        coalesce(field, array()).alias(field) for field in ("hit_spans", "item_ids")
    )
    return with_column_computed_once(
        keyed_df, hits_column, struct(n_words.alias("n_words"), *array_columns)
    ).select("row.*", hits_column)
