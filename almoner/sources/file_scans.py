"""Filter files by path and read them whole or line by line, in batch or streaming mode."""

import copy
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    try_url_decode,
)

from almoner.operators.skew import estimate_input_bytes
from almoner.sources.files import GLOB_CHAR_PATTERN, escape_glob

# Target bytes per task for whole-file reads, unless that would leave cores idle. By default, Spark assumes a file open
# cost of 4 MiB and launches a task for every few dozen small files.
TASK_BYTES = 64 << 20

# File extensions that Spark recognises as compressed text.
COMPRESSED_NAME_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# By default, a stream skips files modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Glob patterns, or a bounded DataFrame with the exact ``path`` of each file.
Paths = str | Sequence[str] | DataFrame


class FileScan:
    """A scan of the given paths, listed at construction time. ``options`` are Spark file source options."""

    def __init__(self, spark: SparkSession, paths: Paths, **options: bool):
        self.spark = spark
        reader = spark.read.format("binaryFile").options(**options)
        self._indexed = (
            _load_listed_files(reader, paths)
            if isinstance(paths, DataFrame)
            else reader.load(paths)
        )
        self._wanted = lit(True)

    def narrowed(self, predicate: Callable[[Column], Column]) -> "FileScan":
        """Return a scan filtered by path. Spark prunes its file index, so excluded files are never opened."""
        scan = copy.copy(self)
        scan._wanted = self._wanted & predicate(col("path"))
        return scan

    def files(self) -> DataFrame:
        """Return ``path``, ``size``, ``modified`` (epoch seconds) and binary ``content`` for each non-empty file."""
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(estimate_input_bytes(self._indexed) / TASK_BYTES),
        )
        return (
            _select_file_metadata(self._indexed, "content")
            .filter(self._wanted)
            .coalesce(num_partitions)
        )

    def other_paths(self, known_files: DataFrame) -> DataFrame:
        """Return the ``path`` of each file not in ``known_files``. This is the only way to find zero-byte files."""
        listed_paths = self._paths().filter(self._wanted)
        return listed_paths.join(
            known_files.selectExpr("path AS known"),
            strip_scheme("path") == strip_scheme("known"),
            "anti",
        )

    def _paths(self) -> DataFrame:
        # Spark's file index includes empty files. Convert it to a DataFrame inside the JVM, with no storage calls.
        jvm = self.spark._jvm
        paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._indexed._jdf.inputFiles()
        )
        paths_dataset = self.spark._jsparkSession.createDataset(
            paths, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(paths_dataset.toDF(), self.spark).toDF("path")


def read_file_lines(files: DataFrame) -> DataFrame:
    """Read ``FileScan.files`` by line, returning each line's ``text`` and the file ``split`` it starts in.

    Compressed files are decompressed. The selected paths are passed to the reader inside the JVM, because a path
    filter would be re-evaluated for every line.
    """
    lines = _load_listed_files(
        files.sparkSession.read.format("text").options(lineSep="\n"), files
    )
    return _select_file_metadata(
        lines, "value AS text", "_metadata.file_block_start AS split"
    )


def file_stream(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Stream a folder recursively as ``FileScan.files`` rows, each file once and at most ``max_files`` per micro-batch.

    A file is opened only if its ``content`` is selected. Files must be immutable once they have a visible name.
    """
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": max_files,
        "maxFileAge": MAX_FILE_AGE,
    }
    files = spark.readStream.load(
        escape_glob(folder), "binaryFile", BINARY_FILE_SCHEMA, **options
    )
    return _select_file_metadata(files, "content")


def percent_decode(text: Column) -> Column:
    """Percent-decode a string, leaving it unchanged if the encoding is invalid. Plus signs are preserved."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def strip_scheme(path_col: str) -> Column:
    """Remove the scheme and host from a URI, since Spark formats them inconsistently."""
    return regexp_replace(path_col, "^[^/]*(//[^/]*)?", "")


def _load_listed_files(reader: DataFrameReader, files: DataFrame) -> DataFrame:
    spark = files.sparkSession
    escaped_paths_jdf = files.select(
        regexp_replace(percent_decode(col("path")), GLOB_CHAR_PATTERN, r"\\$1")
    )._jdf
    paths = getattr(escaped_paths_jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).collect()
    return DataFrame(reader._jreader.load(paths), spark)


def _select_file_metadata(df: DataFrame, *columns: str) -> DataFrame:
    modified_expr = "unix_seconds(_metadata.file_modification_time) AS modified"
    return df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        modified_expr,
        *columns
    )
