"""Split CSV files of any size into record-aligned chunks, so that multiple tasks can process one file in parallel.

A small file is a single chunk. A large file is read line by line, in blocks of bounded size. Quoted fields may contain
line breaks, so record boundaries cannot be determined from a block alone. However, every line affects the quote state
in one of three ways: it preserves it, toggles it, or sets it to a fixed value. The same holds for every block, so a
table with one row per block is enough to resolve each block's initial state. The text is materialized once, in runs of
lines, nearly all of which are already complete chunks. Only the rest, such as a run whose last record continues in the
next block, are shuffled and concatenated.

Both kinds of chunk are then split by the same expression, so file size affects neither records nor validation results.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    first,
    is_valid_utf8,
    last,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from almoner.functions.csv_text import split_csv_records
from almoner.operators.reshape import with_column_computed_once
from almoner.sources.csv_runs import QUOTE_STATES, split_line_runs
from almoner.sources.file_scans import (
    COMPRESSED_NAME_PATTERN,
    FileScan,
    read_file_lines,
)
from almoner.sources.scratch import materialize

# Files up to this size are read whole.
WHOLE_FILE_BYTES = 16 << 20

# Maximum lines per block. A block never crosses a Spark input split. A task holds a few copies of it at a time.
BLOCK_LINES = 1 << 15

# Each chunk of a large file contains the records that start within this many bytes.
PIECE_BYTES = 16 << 10

# A record spanning more than this many bytes of whole blocks cannot fit in one value and is rejected as an unclosed quote.
MAX_RECORD_BYTES = 1 << 30


def csv_pieces(scan: FileScan) -> tuple[DataFrame, DataFrame]:
    """Return the file chunks and the ``path`` of every file that has any. Malformed records do not raise here.

    Each chunk has its file's ``path``, ``modified`` and unparsed ``header`` (null if the file has only empty lines),
    its unparsed ``records``, their offset in ``records_before``, and an ``is_utf8`` flag. The file's total
    ``row_count`` is set only on its first chunk.
    """
    read_by_line = (col("size") > WHOLE_FILE_BYTES) | col("path").rlike(
        COMPRESSED_NAME_PATTERN
    )
    small_files, large_files = (
        scan.files().filter(condition) for condition in (~read_by_line, read_by_line)
    )
    whole_files = _with_records(
        small_files.selectExpr("path", "modified", "string(content) AS text")
    )
    chunks = whole_files.selectExpr(
        "*",
        "get(records, 0) AS header",
        "0L AS before",
        "bigint(size(records)) AS total",
    )
    paths = small_files.select("path")
    if not large_files.select("path").isEmpty():
        large_file_chunks, large_file_paths = _split_into_chunks(
            read_file_lines(large_files)
        )
        chunks = chunks.union(large_file_chunks.select(*chunks.columns))
        paths = paths.union(large_file_paths)
    chunks = chunks.selectExpr(
        "path",
        "modified",
        "header",
        "IF(before = 0, slice(records, 2, size(records)), records) AS records",
        "greatest(before - 1, 0) AS records_before",
        "is_utf8",
        "total - bigint(total > 0) AS row_count",
    )
    return chunks, paths


def _split_into_chunks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the chunks of files that are read line by line, and the ``path`` of each of those files."""
    # Spark may split a file differently each time it plans a scan, so materialize to keep block boundaries stable.
    runs = materialize(split_line_runs(lines, BLOCK_LINES, PIECE_BYTES))
    blocks = materialize(_resolve_block_states(runs))
    texts = _assemble_chunk_texts(runs, blocks)
    file_summaries = (
        _with_records(texts.filter("is_outer"))
        .groupBy("path")
        .agg(
            expr("max(IF(before = 0, get(records, 0), NULL)) AS header"),
            expr("max(before + size(records)) AS total"),
        )
    )
    # Using block as the join key keeps a file's chunks spread across tasks even if the headers are too large to broadcast.
    headers = materialize(blocks.select("path", "block").join(file_summaries, "path"))
    chunks = _with_records(texts.join(headers.drop("path"), "block"))
    return (
        chunks.withColumn("total", expr("IF(is_first, total, NULL)")),
        headers.select("path").distinct(),
    )


def _assemble_chunk_texts(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build each chunk's ``text`` and record offset (``before``).

    ``is_outer`` marks the chunks that contain a file's first or last record.
    """
    runs_with_state = runs.join(blocks.drop("path"), "block")
    runs_with_state = runs_with_state.withColumn(
        "own", expr("IF(is_open, if_open, if_closed)")
    )
    parts = runs_with_state.filter(
        "own.piece IS NOT NULL OR NOT is_runaway"
    ).selectExpr(
        "path",
        "modified",
        "block",
        "line",
        "own.is_whole",
        "coalesce(own.piece, home) AS piece",
        "string(IF(line = unended_run, substr(text, 1, bytes - 1), text)) AS text",
        "earlier + own.before AS before",
        "line = first_run AS is_first",
        "earlier + own.before = 0 OR earlier + own.before + own.count = begun AS is_outer",
    )
    merged_chunks = (
        parts.filter("NOT is_whole")
        .groupBy("path", "modified", "piece")
        .agg(
            concat_ws(
                "", sort_array(collect_list(struct("line", "text")))["text"]
            ).alias("text"),
            *(F.min(name).alias(name) for name in ("block", "before")),
            *(bool_or(name).alias(name) for name in ("is_first", "is_outer")),
        )
    )
    texts = parts.filter("is_whole").select(*merged_chunks.columns).union(merged_chunks)
    # Prepend a newline so that a record's leading U+FEFF is not stripped as a byte-order mark.
    return texts.withColumn("text", concat(lit("\n"), "text"))


def _resolve_block_states(runs: DataFrame) -> DataFrame:
    """Resolve whether each block starts inside quotes (``is_open``) and the chunk where that record began (``home``).

    ``is_runaway`` marks a record that is never properly terminated. Its lines are not merged, because after one stray
    quote they could span the rest of a huge file. The chunk where it began is enough to expose the unclosed quote.
    """
    blocks = runs.groupBy(
        "path", "size", "split", "block", "opens", "closes", "closes_properly"
    ).agg(
        expr("sum(bytes) AS bytes"),
        expr("max(line) AS last_run"),
        *(
            expr(
                f"struct(sum({state}.count) AS count, max({state}.piece) AS piece) AS {state}"
            )
            for state in QUOTE_STATES
        ),
    )
    transitions = {
        "flips": expr("int(opens AND closes)"),
        "settles": expr("IF(opens <> closes, int(opens), NULL)"),
    }

    file_window = Window.partitionBy("path")
    block_order = file_window.orderBy("split", "block")
    is_inside_record = expr("is_open AND closes_properly IS NULL")
    record_window = Window.partitionBy("path", "home")
    is_terminated = bool_or(expr("is_open AND closes_properly IS TRUE")).over(
        record_window
    )
    spanned_bytes = F.sum(when(is_inside_record, col("bytes")).otherwise(0)).over(
        record_window
    )
    # Reading by line hides a missing trailing newline. The byte total is then 1 too high, minus 3 for a byte-order mark.
    # This size check does not work for compressed files, so a final carriage return is treated as a line ending there.
    has_extra_byte = pmod(F.sum("bytes").over(file_window) - col("size"), lit(3)) == 1
    lacks_newline = (
        lead("block").over(block_order).isNull()
        & has_extra_byte
        & ~col("path").rlike(COMPRESSED_NAME_PATTERN)
    )
    return (
        _with_quote_state(blocks.withColumns(transitions), block_order)
        .withColumn("own", expr("IF(is_open, if_open, if_closed)"))
        .withColumn(
            "home",
            last("own.piece", True).over(
                block_order.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(
            "path",
            "block",
            "is_open",
            "home",
            (~is_terminated | (spanned_bytes > MAX_RECORD_BYTES)).alias("is_runaway"),
            _sum_before(col("own.count"), block_order).alias("earlier"),
            F.sum("own.count").over(file_window).alias("begun"),
            first("block").over(block_order).alias("first_run"),
            when(lacks_newline, col("last_run")).alias("unended_run"),
        )
    )


def _with_quote_state(df: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``is_open``, the quote state before each row. A row may set it (``settles``), then toggle it (``flips``)."""
    with_toggle_count = df.withColumn("flipped", _sum_before(col("flips"), order))
    base_state = last(expr("settles - flipped"), True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_toggle_count.withColumn(
        "is_open", (coalesce(base_state, lit(0)) + col("flipped")) % 2 == 1
    )


def _with_records(texts: DataFrame) -> DataFrame:
    with_utf8_flag = texts.withColumn("is_utf8", is_valid_utf8("text"))
    return with_column_computed_once(
        with_utf8_flag, "records", split_csv_records("text")
    ).drop("text")


def _sum_before(value: Column, order: WindowSpec) -> Column:
    return F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, 0)) - value
