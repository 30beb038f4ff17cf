"""Scan a folder containing any number of files.

Spark keeps its file index on the driver and builds more lists of the same length for every scan. For large folders,
tasks instead write the listing to a materialized table and open the files themselves. Python tasks cannot use Hadoop
file systems, so the folder must be mounted on every node, and Hadoop checksum files are not verified.
"""

import itertools
import math
import os
import re
import unicodedata
from urllib.parse import quote, unquote, unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, udf

from almoner.operators.reshape import union_all
from almoner.sources.file_scans import TASK_BYTES, FileScan
from almoner.sources.files import FileSystem, escape_glob
from almoner.sources.scratch import materialize
from almoner.sources.tables import literal_table

# Folders with up to this many entries, counted recursively, use Spark's file index.
MAX_INDEXED_ENTRIES = 20_000

# Estimated cost of opening a file, in equivalent bytes read. Used to choose the number of tasks.
OPEN_COST_BYTES = 4 << 10

# Maximum number of entries that a listing task buffers at a time.
LISTING_BATCH = 10_000

_LOCAL_SCHEME = "file:"


def scan_folder(spark: SparkSession, folder: str) -> FileScan:
    """Scan a folder recursively. The number of files affects only the read strategy."""
    location = FileSystem(spark, folder).uri(folder)
    is_mounted = re.match(f"{_LOCAL_SCHEME}/(?!/)", location)
    if is_mounted and _is_large_folder(unquote(location.removeprefix(_LOCAL_SCHEME))):
        return LargeFolderScan(spark, location)
    return FileScan(spark, escape_glob(folder), recursiveFileLookup=True)


class LargeFolderScan(FileScan):
    """A ``FileScan`` of the folder at a ``file:`` URI that never collects file paths to the driver."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._listing = _listing(spark, location)
        self._wanted = lit(True)
        total_cost_bytes = (
            self._listing.select(F.sum(col("size") + OPEN_COST_BYTES)).first()[0] or 0
        )
        self._tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_cost_bytes / TASK_BYTES),
        )

    def files(self) -> DataFrame:
        """Return the non-empty files. As in ``FileScan``, a file is opened only if its ``content`` is selected."""

        # Nested so that it is serialized by value and the executors do not need this package installed.
        @udf("binary", useArrow=False)
        def read(path):
            with open(
                unquote_to_bytes(path.removeprefix(_LOCAL_SCHEME)), "rb", buffering=0
            ) as file:
                return file.read()

        selected_files = _drop_statistics(
            self._listing.filter((col("size") > 0) & self._wanted)
        )
        return selected_files.repartition(self._tasks, "path").withColumn(
            "content", read("path")
        )

    def _paths(self) -> DataFrame:
        # Match Spark's file index, which includes the empty host (file:///). Empty files' ids are hashed from that form.
        return self._listing.select(
            regexp_replace("path", f"^{_LOCAL_SCHEME}", f"{_LOCAL_SCHEME}//").alias(
                "path"
            )
        )


def _is_large_folder(root: str) -> bool:
    """Return whether a mounted folder has more than ``MAX_INDEXED_ENTRIES``, stopping once the limit is exceeded."""
    entry_counter = itertools.count(1)
    folders = [root] if os.path.isdir(root) else []
    while folders:
        try:
            entries = os.scandir(folders.pop())
        except OSError:
            # The scan itself reports unreadable folders, unless they are hidden.
            continue
        with entries:
            for entry in entries:
                if next(entry_counter) > MAX_INDEXED_ENTRIES:
                    return True
                if entry.is_dir():
                    folders.append(entry.path)
    return False


def _listing(spark: SparkSession, location: str) -> DataFrame:
    """List visible files breadth-first and materialize their ``path``, ``size`` and ``modified`` (epoch seconds)."""

    def is_hidden(name):
        return (
            name.startswith(".")
            or (name.startswith("_") and "=" not in name)
            or name.endswith("._COPYING_")
        )

    def encode_char(match):
        """Percent-encode like Hadoop URIs, which preserve non-ASCII characters other than spaces and controls."""
        is_safe = not match[0].isascii() and unicodedata.category(match[0]) not in (
            "Cc",
            "Cs",
            "Zl",
            "Zp",
            "Zs",
        )
        return match[0] if is_safe else quote(os.fsencode(match[0]))

    def iter_entries(folder):
        with os.scandir(
            unquote_to_bytes(folder.removeprefix(_LOCAL_SCHEME))
        ) as entries:
            for entry in entries:
                if is_hidden(name := entry.name.decode(errors="surrogateescape")):
                    continue
                try:
                    status = entry.stat()
                except FileNotFoundError:
                    continue
                path = (
                    folder
                    + "/"
                    + re.sub(r"[^A-Za-z0-9_!.~'()*:@&=+$,;-]", encode_char, name)
                )
                yield path, status.st_size, status.st_mtime_ns // 10**9, entry.is_dir()

    def list_folders(batches):
        entries = (
            entry
            for batch in batches
            for folder in batch["path"].to_pylist()
            for entry in iter_entries(folder)
        )
        while rows := list(itertools.islice(entries, LISTING_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))),
                ["path", "size", "modified", "is_folder"],
            )

    schema = "path string, size bigint, modified bigint, is_folder boolean"
    folders = literal_table(spark, [{"path": location}], "path string")
    file_dfs = []
    while not folders.isEmpty():
        partitioned_folders = folders.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        level_entries = materialize(
            partitioned_folders.mapInArrow(list_folders, schema)
        )
        file_dfs.append(level_entries.filter("NOT is_folder").drop("is_folder"))
        folders = level_entries.filter("is_folder").select("path")
    return union_all(*file_dfs)


def _drop_statistics(listing: DataFrame) -> DataFrame:
    """Drop plan statistics so the optimizer does not estimate the size of the file contents from the small listing."""
    spark, jdf = listing.sparkSession, listing._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
