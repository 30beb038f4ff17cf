"""Read files from a drop folder recursively, filtering by file name before opening them.

Senders that number their files name them ``<number>~<name>``, with the name percent-encoded. The number becomes the
``file_id``, so the same name can be delivered repeatedly. Other files get an id that increases with their modification
time in seconds. As usual in Spark, names starting with ``_`` or ``.`` are hidden, which is useful for partial uploads.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    expr,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
    transform,
    when,
)

from almoner.functions.clock import from_epoch_seconds
from almoner.functions.csv_text import record_fields
from almoner.operators.reshape import with_column_computed_once, union_all
from almoner.operators.skew import salted_join
from almoner.sources.csv_pieces import csv_pieces
from almoner.sources.file_scans import (
    COMPRESSED_NAME_PATTERN,
    FileScan,
    file_stream,
    percent_decode,
)
from almoner.sources.files import FileSystem
from almoner.sources.folder_scans import scan_folder
from almoner.sources.scratch import materialize, materialize_result
from almoner.sources.tables import literal_table

NUMBERED_NAME_PATTERN = r"(?s)\A(-?[0-9]+)~(.*)\z"

# Columns that identify a file, shared by all of its chunks.
FILE_KEY = ["file_id", "file_name"]

# Config key for the maximum file size that Spark will read as a single value.
MAX_LENGTH_SETTING = "spark.sql.sources.binaryFile.maxLength"

# An unnumbered file's id is its modification time in epoch seconds, followed by this many bits of its path hash.
_HASH_BITS = 30


@dataclass(frozen=True)
class DropFolder:
    """Recursive file source rooted at ``path``. Each reader takes a regex that is searched for in the file name."""

    spark: SparkSession
    path: str

    def contents(self, pattern: str = "") -> DataFrame:
        """Return one row per file: ``path``, ``file_id``, ``file_name``, ``landed_at`` and binary ``content``.

        ``content`` is null if the file is empty or too large for a single value. ``landed_at`` is null for empty files.
        """
        scan = self._scan(pattern)
        files = scan.files()
        within_limit = self._fits_one_value()
        all_files = union_all(
            files.filter(within_limit),
            files.filter(~within_limit).drop("content"),
            scan.other_paths(files),
        )
        return all_files.select("path", *_file_metadata_columns(), "content")

    def csv_pieces(self, pattern: str = "") -> DataFrame:
        """Parse CSV files of any size into the columns of ``landing.parse_files``, with one row per chunk.

        A file is malformed if any of its chunks is flagged. This includes compressed and non-UTF-8 files, for which
        ``is_utf8`` is false. ``row_count`` is set only on a file's first chunk.
        """
        scan = self._scan(pattern)
        return _parse_chunks(scan, scan.other_paths)

    def csv_files(self, pattern: str = "") -> DataFrame:
        """Materialize ``csv_pieces`` and propagate the ``malformed`` flag to every chunk of a malformed file."""
        return _flag_malformed_files(
            materialize_result(self.spark, lambda: self.csv_pieces(pattern))
        )

    def content_stream(self, pattern: str, max_files: int) -> DataFrame:
        """Stream the ``contents`` rows that have non-null content, at most ``max_files`` per micro-batch."""
        return (
            self._stream(pattern, max_files)
            .filter(self._fits_one_value())
            .select("path", *_file_metadata_columns(), "content")
        )

    def path_stream(self, pattern: str, max_files: int) -> DataFrame:
        """Stream the ``path`` of each new file, however large, without opening it. Spark skips zero-byte files."""
        return self._stream(pattern, max_files).select("path")

    def arrived_pieces(
        self, paths: DataFrame, pattern: str, processed_files: DataFrame
    ) -> DataFrame:
        """Return the ``csv_pieces`` for a ``path_stream`` micro-batch and for any unprocessed zero-byte files.

        ``processed_files`` holds the ``FILE_KEY`` of the files handled by earlier batches.
        """
        scan = self._scan(pattern)
        empty_files = scan.other_paths(scan.files()).withColumn(
            "modified", lit(None).cast("bigint")
        )
        empty_files = materialize(empty_files.select("path", *_file_metadata_columns()))
        # Semi-join the history first to avoid shuffling it when there are few empty files.
        new_empty_paths = empty_files.join(
            processed_files.join(empty_files, FILE_KEY, "semi"), FILE_KEY, "anti"
        ).select("path")
        compressed_paths = paths.filter(col("path").rlike(COMPRESSED_NAME_PATTERN))
        return _parse_chunks(
            FileScan(paths.sparkSession, paths),
            lambda _: compressed_paths.union(new_empty_paths),
        )

    def _fits_one_value(self) -> Column:
        return col("size") <= int(self.spark.conf.get(MAX_LENGTH_SETTING))

    def _stream(self, pattern: str, max_files: int) -> DataFrame:
        return file_stream(self.spark, self.path, max_files).filter(
            _parse_file_name(col("path")).rlike(pattern)
        )

    def _scan(self, pattern: str) -> FileScan:
        return scan_folder(self.spark, self.path).narrowed(
            lambda path: _parse_file_name(path).rlike(pattern)
        )


def read_drop_folder(spark: SparkSession, folder: str, pattern: str = "") -> DataFrame:
    """Read a ``DropFolder``'s UTF-8 files as a landed files table. Only empty files need a separate mtime lookup."""
    files = DropFolder(spark, folder).contents(pattern)
    fs = FileSystem(spark, folder)
    empty_paths = files.filter("landed_at IS NULL").select("path").toLocalIterator()
    empty_file_rows = (
        {"path": path, "modified": fs.modified_seconds(unquote(path)), "content": ""}
        for (path,) in empty_paths
    )
    empty_files = literal_table(
        spark, empty_file_rows, "path string, modified bigint, content string"
    ).select(*_file_metadata_columns(), "content")
    size_error = raise_error(concat("path", lit(" is too large for one row.")))
    text = coalesce(decode("content", "UTF-8"), size_error)
    return (
        files.filter("landed_at IS NOT NULL")
        .withColumn("content", text)
        .drop("path")
        .union(empty_files)
    )


def _parse_chunks(
    scan: FileScan, get_unread_paths: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse a scan's uncompressed files in chunks, and add one row per file returned by ``get_unread_paths``."""
    chunks, paths = csv_pieces(
        scan.narrowed(lambda path: ~path.rlike(COMPRESSED_NAME_PATTERN))
    )
    has_header = col("header").isNotNull()
    chunks = with_column_computed_once(
        chunks.withColumn("has_header", has_header),
        "header",
        record_fields(col("header")),
    )
    chunks = with_column_computed_once(
        chunks, "records", transform("records", record_fields)
    )
    is_malformed = """NOT is_utf8 OR (has_header AND header IS NULL)
                   OR exists(records, fields -> fields IS NULL OR size(fields) <> size(header))"""
    unread_files = get_unread_paths(paths).withColumn(
        "is_utf8", ~col("path").rlike(COMPRESSED_NAME_PATTERN)
    )
    all_chunks = union_all(
        chunks.withColumn("malformed", expr(is_malformed)),
        unread_files.selectExpr("*", "NOT is_utf8 AS malformed", "0L AS row_count"),
    )
    return all_chunks.select(
        *_file_metadata_columns(),
        "header",
        "records",
        "records_before",
        "row_count",
        "is_utf8",
        "malformed",
    )


def _flag_malformed_files(chunks: DataFrame) -> DataFrame:
    malformed_files = materialize(
        chunks.filter("malformed").select(*FILE_KEY, "malformed").distinct()
    )
    return salted_join(
        chunks.drop("malformed"), malformed_files, FILE_KEY, "left"
    ).fillna(False, ["malformed"])


def _file_metadata_columns() -> list[Column]:
    """Derive ``file_id``, ``file_name`` and ``landed_at`` from ``path`` and ``modified`` (epoch seconds)."""
    file_number = regexp_extract(
        _stored_file_name(col("path")), NUMBERED_NAME_PATTERN, 1
    ).try_cast("bigint")
    fallback_id = expr(
        f"shiftleft(coalesce(modified, 0L), {_HASH_BITS}) + pmod(xxhash64(path), {1 << _HASH_BITS})"
    )
    return [
        coalesce(file_number, fallback_id).alias("file_id"),
        _parse_file_name(col("path")).alias("file_name"),
        from_epoch_seconds(col("modified")).alias("landed_at"),
    ]


def _parse_file_name(path: Column) -> Column:
    basename = _stored_file_name(path)
    return when(
        basename.rlike(NUMBERED_NAME_PATTERN),
        percent_decode(regexp_extract(basename, NUMBERED_NAME_PATTERN, 2)),
    ).otherwise(basename)


def _stored_file_name(path: Column) -> Column:
    """Return the path's basename, percent-decoded because Spark reports paths as URIs."""
    return percent_decode(substring_index(path, "/", -1))
