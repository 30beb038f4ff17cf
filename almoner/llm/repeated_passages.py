"""Exact substring deduplication: remove passages seen earlier in the corpus, using one suffix array per shard.

A window is a substring of ``length`` bytes. Identical windows must be routed to the same shard, and shards must stay
small no matter how often a passage is repeated:

1. A window's anchor is its minimizer (the substring with the lowest hash), so identical windows have the same anchor
   and adjacent windows usually share one. Initially only anchors are shuffled. A window whose anchor occurs once is
   unique. In periodic text, only the first few periods are anchored; the rest are compared with them locally.
2. The remaining windows are duplicate candidates. For a rare anchor, the shard key is derived from one of its
   occurrences, so a long shared passage is shuffled as a single record. A frequent anchor gets its own shard.
3. Identical passages are deduplicated before the shuffle, keeping the earliest. A shard that is still oversized is
   split by hashing progressively longer substrings of its windows, up to the whole window.
4. In each shard's suffix array, identical windows are adjacent entries with a long common prefix. The first
   occurrence is kept, and all other candidates are removed.

Hashes are used only for partitioning. Window equality is always decided by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from almoner.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_FIRST,
    binary_array,
    sliding_uint64,
    list_offsets,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
    batch_slices,
    utf8_bytes,
)
from almoner.llm.identity import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    join_on_doc_key,
    with_annotations,
)
from almoner.llm.suffix_arrays import permuted_lcp_array, suffix_array
from almoner.llm.tasks import (
    batch_udf,
    map_batches,
    eager_shuffle_cleanup,
    slice_text_batches,
    whole_text,
)
from almoner.operators.reshape import with_column_computed_once, union_all
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.session import SHUFFLE_PARTITIONS
from almoner.sources.scratch import materialize, materialize_result

WINDOW_BYTES = 100

# Anchors with more occurrences than this are treated as frequent.
MAX_RARE_OCCURRENCES = 32

# Rare anchors share a shard if their representative occurrences fall in the same 2**12-byte block of a document.
HOME_BLOCK_BITS = 12

# Target text size per suffix array. Building one takes roughly 60 times as much memory.
SHARD_BYTES = 1 << 20

# Shards holding over half of a task's share of the passages are also split, unless they are smaller than this.
TINY_SHARD_BYTES = 16 << 10

SPLIT_FANOUT = 4

# Number of times an anchor must recur at a fixed distance before the text is checked for periodicity.
PERIODIC_RUNS = 8

_SCAN_BITS = 15


def with_repeats_removed(
    documents: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings are matched against the original input, may
    overlap and never cross documents. Adds ``removed_spans``, the maximal removed byte ranges (zero-based, end
    exclusive), and ``kept_bytes``, which is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty. Duplicate rows count as one document and get the same result; rows that share only
    their id are ordered by text hash, and null ids sort last. Runtime is linear in text length, even for text that
    consists of one repeated character or pattern.
    """
    if length < 16:
        raise ValueError("Strings of fewer than 16 bytes are too short to anchor.")
    spark = documents.sparkSession
    with eager_shuffle_cleanup(spark):
        spans_df = materialize_result(
            spark,
            lambda: _find_duplicate_spans(
                select_keyed_texts(documents), length, shard_bytes
            ),
        )
    annotated = with_annotations(documents, spans_df).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    content = whole_text().cast("binary")
    spans = col("removed_spans")
    deduplicated = batch_udf(_remove_spans, "binary")(
        when(F.size(spans) > 0, content), spans["start"], spans["end"]
    )
    return annotated.withColumn(
        "kept_bytes", when(F.size(spans) > 0, deduplicated).otherwise(content)
    )


def _find_duplicate_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    candidates = materialize_result(
        texts.sparkSession, lambda: _find_candidate_runs(texts, length)
    )
    passages = _in_small_shards(
        _extract_passages(texts, candidates, length), length, shard_bytes
    )
    shards = passages.drop("lead").repartition("shard").sortWithinPartitions("shard")
    first_occurrences = map_batches(
        shards,
        partial(_find_first_occurrences, length, shard_bytes),
        f"{DOC_KEY_SCHEMA}, edge int",
    )

    # First occurrences are a subset of the candidates, so the edges with an odd count delimit the duplicate runs.
    edges = flatten(
        transform("runs", lambda run: array(run.start, run.start + run.windows))
    )
    all_edges = union_all(
        candidates.select(*DOC_KEY_COLUMNS, explode(edges).alias("edge")),
        first_occurrences,
    ).repartition(*DOC_KEY_COLUMNS)
    duplicate_edges = (
        all_edges.groupBy(*DOC_KEY_COLUMNS, "edge").count().filter("count % 2 = 1")
    )
    duplicates = duplicate_edges.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    return _to_byte_spans(duplicates, length)


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return, per document with candidates, the ``runs`` of candidate windows with the same (possibly null) shard."""
    schema = f"anchor bigint, {DOC_KEY_SCHEMA}, start int, windows int, lead int"
    anchored = materialize(
        map_batches(texts, partial(_group_windows_by_anchor, length), schema)
    )
    block_id = shiftleft(xxhash64(*DOC_KEY_COLUMNS), 31 - HOME_BLOCK_BITS) + shiftright(
        "start", HOME_BLOCK_BITS
    )
    periodic = anchored.filter("anchor IS NULL")
    anchored = anchored.filter("anchor IS NOT NULL")
    counts = anchored.groupBy("anchor").agg(
        count("*").alias("count"), F.min(block_id).alias("home")
    )
    repeated = counts.filter("count > 1").selectExpr(
        "anchor", f"IF(count <= {MAX_RARE_OCCURRENCES}, home, NULL) AS home"
    )
    candidates = (
        union_all(salted_join(anchored, repeated, ["anchor"]), periodic)
        .repartition(*DOC_KEY_COLUMNS)
        .distinct()
    )

    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    end = col("start") + col("windows")
    continues_run = (lag("home").over(doc_window) == col("home")) & (
        lag(end).over(doc_window) == col("start")
    )
    with_run_starts = candidates.withColumn(
        "opens", when(continues_run, None).otherwise(col("start"))
    )
    runs = with_run_starts.withColumn("start", F.max("opens").over(doc_window)).groupBy(
        *DOC_KEY_COLUMNS, "start"
    )
    runs = runs.agg(
        expr("int(sum(windows)) AS windows"),
        expr("min(coalesce(home, anchor)) AS shard"),
        expr("min(IF(home IS NULL, lead, NULL)) AS lead"),
    )
    return runs.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct("start", "windows", "shard", "lead")).alias("runs")
    )


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each run. ``lead`` is a frequent anchor's offset within them, or null for rare anchors."""
    joined = join_on_doc_key(
        texts.withColumn("text", col("text").cast("binary")), candidates
    )
    schema = f"{DOC_KEY_SCHEMA}, start int, windows int, shard bigint, lead int, content binary"
    return map_batches(joined, partial(_slice_passages, length), schema)


def _in_small_shards(passages: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Deduplicate passages, keeping the earliest, and split oversized shards of frequent anchors until they fit."""
    completed = []
    band_width = _count_anchor_positions(length)
    size_limit = None
    while True:
        earliest = passages.groupBy("shard", "content", "windows", "lead").agg(
            F.min(struct(*DOC_KEY_COLUMNS, "start")).alias("first")
        )
        passages = materialize(earliest.select("*", "first.*").drop("first"))
        size = expr(f"coalesce(sum(windows + {length - 1}), 0) AS size")
        if size_limit is None:
            bytes_per_task = passages.agg(size).first()[0] / int(
                passages.sparkSession.conf.get(SHUFFLE_PARTITIONS)
            )
            size_limit = min(shard_bytes, max(TINY_SHARD_BYTES, bytes_per_task / 2))
        shard_sizes = passages.filter("lead IS NOT NULL").groupBy("shard").agg(size)
        oversized = materialize(
            shard_sizes.filter(col("size") > size_limit).select("shard")
        )
        if band_width == 1 or oversized.isEmpty():
            return union_all(*completed, passages)
        hot_keys = find_hot_keys(passages, ["shard"])
        band_width = -(-band_width // SPLIT_FANOUT)
        completed.append(salted_join(passages, oversized, ["shard"], "anti", hot_keys))
        passages = _shard_by_band(
            salted_join(passages, oversized, ["shard"], "semi", hot_keys),
            length,
            band_width,
        )


def _shard_by_band(passages: DataFrame, length: int, band_width: int) -> DataFrame:
    """Group windows into bands of ``band_width`` anchor offsets, and reshard by the bytes common to each band."""
    bands = expr(
        f"sequence(int((lead - windows + 1) DIV {band_width}), int(lead DIV {band_width}))"
    )
    banded = passages.withColumn("band", explode(bands))
    overlap_start = col("lead") - col("band") * band_width
    first_window = greatest(overlap_start - band_width + 1, lit(0))
    windows = least(overlap_start + 1, "windows") - first_window
    return banded.select(
        *DOC_KEY_COLUMNS,
        xxhash64(
            "shard",
            "band",
            substring("content", overlap_start + 1, length - band_width + 1),
        ).alias("shard"),
        substring("content", first_window + 1, windows + length - 1).alias("content"),
        (col("start") + first_window).alias("start"),
        (col("lead") - first_window).alias("lead"),
        windows.alias("windows"),
    )


def _to_byte_spans(duplicates: DataFrame, length: int) -> DataFrame:
    """Convert the sorted ``edges`` of window runs into the maximal byte spans those windows cover."""
    edges = col("edges")

    def is_span_boundary(edge: Column, index: Column) -> Column:
        adjacent_run_edge = get(edges, index + when(index % 2 == 0, -1).otherwise(1))
        return coalesce(F.abs(edge - adjacent_run_edge) >= length, lit(True))

    def build_span(index: Column) -> Column:
        return struct(
            edges[index].alias("start"), (edges[index + 1] + length - 1).alias("end")
        )

    merged = with_column_computed_once(
        duplicates, "edges", F.filter(edges, is_span_boundary)
    )
    spans = transform(sequence(lit(0), F.size(edges) - 2, lit(2)), build_span)
    return merged.select(*DOC_KEY_COLUMNS, spans.alias("removed_spans"))


def _remove_spans(
    contents: pa.Array, span_starts: pa.Array, span_ends: pa.Array
) -> pa.Array:
    kept_bytes = (
        content
        and b"".join(
            content[start:end]
            for start, end in zip([0, *ends], [*starts, len(content)])
        )
        for content, starts, ends in zip(
            contents.to_pylist(), span_starts.to_pylist(), span_ends.to_pylist()
        )
    )
    return pa.array(kept_bytes, pa.binary())


def _count_anchor_positions(length: int) -> int:
    """Return the number of possible anchor offsets in a window. An anchor spans 3/8 of it, and at least 8 bytes."""
    return length - max(8, length * 3 // 8) + 1


def _group_windows_by_anchor(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor. Periodic repeats get a null anchor."""
    for batch in slice_text_batches(batches, 1 << 20):
        data, offsets = utf8_bytes(batch["text"])
        num_windows, step = len(data) - length + 1, 1 << _SCAN_BITS
        if num_windows <= 0:
            continue
        scans = [
            _scan_anchors(data[pos : pos + step + length - 1], length, pos)
            for pos in range(0, num_windows, step)
        ]
        first_windows, positions, anchors = map(np.concatenate, zip(*scans))
        changes = run_starts(positions)
        first_windows, positions, anchors = (
            first_windows[changes],
            positions[changes],
            anchors[changes],
        )

        rows = np.searchsorted(offsets, positions, "right") - 1
        starts = np.maximum(first_windows, offsets[rows])
        windows = (
            np.minimum(
                np.append(first_windows[1:], num_windows),
                offsets[rows + 1] - length + 1,
            )
            - starts
        )
        rows, starts, windows, positions, anchors = (
            values[windows > 0]
            for values in (rows, starts, windows, positions, anchors)
        )
        is_repeat = _find_periodic_repeats(
            data, length, offsets[rows], starts, windows, positions, anchors
        )
        group_starts = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1)))
        int_columns = {
            "start": (starts - offsets[rows])[group_starts],
            "windows": np.add.reduceat(windows, group_starts),
            "lead": (positions - starts)[group_starts],
        }
        yield pa.record_batch(
            {
                "anchor": pa.array(
                    anchors[group_starts].view(np.int64), mask=is_repeat[group_starts]
                )
            }
            | {name: batch[name].take(rows[group_starts]) for name in DOC_KEY_COLUMNS}
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
        )


def _find_periodic_repeats(
    data: np.ndarray,
    length: int,
    text_starts: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    positions: np.ndarray,
    anchors: np.ndarray,
) -> np.ndarray:
    """Flag runs with a regularly recurring anchor whose bytes exactly match the same text one period earlier."""
    is_recurring = (anchors == np.roll(anchors, 1)) & (
        text_starts == np.roll(text_starts, 1)
    )
    periods = np.where(is_recurring, np.diff(positions, prepend=positions[:1]), 0)
    periods[starts - periods < text_starts] = 0
    bounds = np.append(run_starts(periods), len(periods))
    is_repeat = np.zeros(len(periods), bool)
    ends = starts + windows + length - 1
    for segment in np.flatnonzero(
        (np.diff(bounds) >= PERIODIC_RUNS) & (periods[bounds[:-1]] > 0)
    ):
        runs = slice(*bounds[segment : segment + 2])
        period = periods[bounds[segment]]
        start, end = starts[runs][0], ends[runs][-1]
        mismatches = lengths_to_offsets(
            data[start:end] != data[start - period : end - period]
        )
        is_repeat[runs] = (
            mismatches[ends[runs] - start] == mismatches[starts[runs] - start]
        )
    return is_repeat


def _slice_passages(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each run that has a shard, with its ``content``. Slicing in Spark would copy the full text per run."""
    for batch in slice_text_batches(batches):
        data, offsets = utf8_bytes(batch["text"])
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        has_shard = runs["shard"].is_valid().to_numpy(zero_copy_only=False)
        runs = runs.filter(has_shard)
        rows = owners(np.diff(list_offsets(batch["runs"])))[has_shard]
        starts = offsets[rows] + runs["start"].to_numpy()
        sizes = runs["windows"].to_numpy() + length - 1
        for chunk in batch_slices(lengths_to_offsets(sizes), SHARD_BYTES):
            content = binary_array(
                data[concat_ranges(starts[chunk], sizes[chunk])],
                lengths_to_offsets(sizes[chunk]),
            )
            columns = [
                *batch.select(DOC_KEY_COLUMNS).take(rows[chunk]).columns,
                *runs[chunk].columns,
                content.cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*DOC_KEY_COLUMNS, *runs.schema.names, "content"]
            )


def _scan_anchors(
    data: np.ndarray, length: int, base_offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, position and hash of each new anchor. Ties resolve to the leftmost position."""
    num_positions = _count_anchor_positions(length)
    anchor_size = length - num_positions + 1
    words = sliding_uint64(data) * MIX_FIRST
    words ^= words >> 32
    hashes = np.zeros(len(data) - anchor_size + 1, np.uint64)
    for offset in (*range(0, anchor_size - 8, 8), anchor_size - 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA

    # Pack the position into each hash's low 32 bits, so the sliding minimum (by doubling) also yields the argmin.
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < num_positions:
        step = min(covered, num_positions - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    first_windows = run_starts(minima)
    positions = minima[first_windows].astype(np.uint32).astype(np.int64)
    return first_windows + base_offset, positions + base_offset, hashes[positions]


def _find_first_occurrences(
    length: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the start and end edge of each run of first-occurrence windows."""
    for shard in _rebatch_by_shard(batches, shard_bytes):
        # Each window belongs to one passage, so after sorting, earlier windows have lower offsets in the buffer.
        passages = shard.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        )
        data, offsets = utf8_bytes(passages["content"])
        suffixes = suffix_array(data)
        group_starts = np.flatnonzero(
            permuted_lcp_array(data, suffixes)[suffixes] < length
        )

        is_window = np.zeros(len(data), bool)
        is_window[concat_ranges(offsets[:-1], passages["windows"].to_numpy())] = True
        is_earliest = np.zeros(len(data) + 1, bool)
        is_earliest[
            np.minimum.reduceat(
                np.where(is_window[suffixes], suffixes, len(data)), group_starts
            )
        ] = True

        edges = np.flatnonzero(np.diff(is_earliest[:-1], prepend=False))
        rows = np.searchsorted(offsets, edges, "right") - 1
        doc_offsets = (
            edges - offsets[rows] + passages["start"].to_numpy()[rows]
        ).astype(np.int32)
        yield passages.select(DOC_KEY_COLUMNS).take(rows).append_column(
            "edge", pa.array(doc_offsets)
        )


def _rebatch_by_shard(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by shard, so small shards share a suffix array and no shard spans two batches."""
    pending = []
    for batch in batches:
        passages = pa.concat_batches([*pending, batch])
        bounds = np.append(run_starts(passages["shard"].to_numpy()), len(passages))
        groups = batch_slices(utf8_bytes(passages["content"])[1][bounds], size)
        *complete, last = (
            passages[bounds[group.start] : bounds[group.stop]] for group in groups
        )
        yield from complete
        pending = [last]
    yield from pending
