"""Join-based matching for benchmarks too large to broadcast. The corpus is searched once for any benchmark size.

Tasks aggregate the benchmark's windows into a bounded-size ``PatternPrefilter``, and only that is broadcast.
Candidates that pass the prefilter are joined to the benchmark windows on their text, with the join partitions acting
as hash buckets. No text is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    collect_set,
    expr,
    flatten,
    get,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from almoner.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from almoner.llm.tasks import map_batches, slice_text_batches
from almoner.llm.words import TokenizedTexts
from almoner.llm.wu_manber import PatternPrefilter
from almoner.operators.reshape import with_column_computed_once
from almoner.operators.skew import salted_join
from almoner.sources.scratch import materialize

# The prefilter is about four times the benchmark's size, capped at 64 MiB. False positives increase as it fills up.
MAX_SIEVE_BITS = 22

_WINDOWS_PER_BATCH = 1 << 14


def iter_item_windows(
    words: TokenizedTexts, window: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct window length in the items, with the starting word positions of those windows."""
    word_counts = np.diff(words.offsets)
    lengths = np.minimum(word_counts, window)
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_indices = np.flatnonzero(lengths == length)
        yield length, concat_ranges(
            words.offsets[item_indices], word_counts[item_indices] - length + 1
        )


def find_hits_by_join(
    texts: DataFrame, items: DataFrame, window: int, benchmark_bytes: int
) -> DataFrame:
    """Return ``hit_spans`` and ``item_ids`` for each ``digest`` whose ``text`` contains a benchmark window."""
    prefilter, lengths = _build_window_filter(
        items, window, min(MAX_SIEVE_BITS, (benchmark_bytes // 4 + 1).bit_length())
    )
    broadcast_prefilter = texts.sparkSession.sparkContext.broadcast(prefilter)

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 1 << 20):
            words = TokenizedTexts(batch["text"])
            for length in lengths:
                for starts in broadcast_prefilter.value.candidates(words, length):
                    yield from _extract_window_texts(
                        batch.select(["digest"]), words, starts, length
                    )

    candidates = materialize(
        map_batches(
            texts, find_candidates, "digest string, start int, end int, wording binary"
        )
    )
    windows = map_batches(
        items,
        partial(_generate_window_batches, window),
        "item_id string, start int, end int, wording binary",
    )
    items_by_window = windows.groupBy("wording").agg(
        collect_set("item_id").alias("item_ids")
    )
    hits = salted_join(candidates, items_by_window, ["wording"]).groupBy("digest")
    hits = hits.agg(
        expr("collect_set(struct(start, end)) AS occurrences"),
        expr("flatten(collect_set(item_ids)) AS item_ids"),
    )
    hit_positions = flatten(
        transform("occurrences", lambda span: sequence(span.start, span.end - 1))
    )
    covered_positions = sort_array(array_distinct(hit_positions))
    return with_column_computed_once(hits, "covered", covered_positions).select(
        "digest", _consecutive_runs("covered").alias("hit_spans"), "item_ids"
    )


def _build_window_filter(
    items: DataFrame, window: int, size_bits: int
) -> tuple[PatternPrefilter, list[int]]:
    """Return a prefilter of all windows, and the window lengths. Tasks encode lengths as negative cell indices."""

    def build_partial_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filter = PatternPrefilter(size_bits)
        negated_lengths = set()
        for batch in slice_text_batches(batches):
            words = TokenizedTexts(batch["text"])
            for length, starts in iter_item_windows(words, window):
                partial_filter.add(words, starts, length)
                negated_lengths.add(-length)
        cells = np.concatenate(
            [list(negated_lengths), np.flatnonzero(partial_filter.cells)]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "cell": cells,
                "bits": partial_filter.cells.take(cells, mode="clip").view(np.int64),
            }
        )

    merged = (
        map_batches(items, build_partial_filter, "cell int, bits bigint")
        .groupBy("cell")
        .agg(bit_or("bits"))
        .toArrow()
    )
    prefilter, (cells, bits) = PatternPrefilter(size_bits), (
        column.to_numpy() for column in merged.columns
    )
    prefilter.cells[cells[cells >= 0]] = bits[cells >= 0].view(np.uint64)
    return prefilter, (-cells[cells < 0]).tolist()


def _generate_window_batches(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        for length, starts in iter_item_windows(words, window):
            yield from _extract_window_texts(
                batch.select(["item_id"]), words, starts, length
            )


def _extract_window_texts(
    keys: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each window's source key, span and text (``wording``), skipping windows that cross a text boundary."""
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    valid_indices = np.flatnonzero(starts + length <= words.offsets[rows + 1])
    for batch_start in range(0, len(valid_indices), _WINDOWS_PER_BATCH):
        batch_indices = valid_indices[batch_start : batch_start + _WINDOWS_PER_BATCH]
        word_indices = (starts[batch_indices, None] + np.arange(length)).ravel()
        byte_lengths = words.lengths[word_indices] + 1
        window_texts = binary_array(
            words.data[concat_ranges(words.starts[word_indices], byte_lengths)],
            lengths_to_offsets(byte_lengths)[::length],
        )
        start = (starts[batch_indices] - words.offsets[rows[batch_indices]]).astype(
            np.int32
        )
        columns = [
            *keys.take(rows[batch_indices]).columns,
            start,
            start + length,
            window_texts.cast(pa.binary()),
        ]
        yield pa.record_batch(columns, [*keys.schema.names, "start", "end", "wording"])


def _consecutive_runs(array_column: str) -> Column:
    """Collapse a strictly increasing integer array into ranges of consecutive values, end exclusive."""
    run_starts = F.filter(
        array_column, lambda x, i: ~get(array_column, i - 1).eqNullSafe(x - 1)
    )
    run_ends = F.filter(
        array_column, lambda x, i: ~get(array_column, i + 1).eqNullSafe(x + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
