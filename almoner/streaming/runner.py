"""Helpers for reading raw tables as streams and writing streams to the warehouse."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from almoner.session import SHUFFLE_PARTITIONS, session_settings
from almoner.sources.arrivals import prepare_stream_folder
from almoner.sources.file_scans import MAX_FILE_AGE
from almoner.sources.files import escape_glob
from almoner.sources.schemas import RAW_SCHEMAS
from almoner.sources.scratch import working_copies
from almoner.sources.warehouse import Warehouse

DEFAULT_BATCHES = 3

# Larger backlogs are split into more batches, which limits the work lost to a failure.
MAX_FILES_PER_BATCH = 20_000

# State is never evicted, so use RocksDB to keep it on disk instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, the default checkpoint file manager spawns several processes per file.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def table_stream(
    warehouse: Warehouse, data_dir: str, table: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream a raw table with its declared schema, splitting the file backlog into ``batches`` micro-batches.

    New rows are picked up immediately for a directory source, and on the next restart for a single-file source.
    """
    spark = warehouse.spark
    folder = prepare_stream_folder(warehouse, data_dir, table, batches)
    num_files = len(
        spark.read.schema(RAW_SCHEMAS[table]).parquet(escape_glob(folder)).inputFiles()
    )
    files_per_batch = (
        min(math.ceil(num_files / batches), MAX_FILES_PER_BATCH)
        if num_files >= 2 * batches
        else 1
    )
    return folder_stream(spark, folder, table, files_per_batch)


def folder_stream(
    spark: SparkSession, folder: str, table: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream a raw table's folder, reading each file once and at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).options(
        maxFilesPerTrigger=max_files, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(escape_glob(folder))


def checkpoint_folder(warehouse: Warehouse, table: str) -> str:
    """Return the checkpoint location for the stream that writes to ``table``."""
    return f"{warehouse.root}/_streams/{table}"


def batch_writer(
    warehouse: Warehouse,
    commit_table: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    ``commit_table`` is the table that ``write_batch`` writes last, so a batch committed to it is complete. The
    checkpoint is stored in the warehouse alongside the output tables. Materialized data is released after each batch.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.has_batch(commit_table, batch_id):
            # Streaming state is saved only when the batch is consumed, so even a committed batch must be fully read.
            batch_df.write.format("noop").mode("append").save()
        else:
            with working_copies():
                write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_if_uncommitted)
    return writer.option(
        "checkpointLocation", checkpoint_folder(warehouse, commit_table)
    )


def upsert_writer(
    warehouse: Warehouse, table: str, agg_df: DataFrame, key: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that syncs a streaming aggregate to a table by upserting each batch's changed rows."""
    return batch_writer(
        warehouse,
        table,
        agg_df,
        lambda df, batch_id: warehouse.upsert(table, df, key, batch_id),
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the writer's configured trigger.

    The shuffle partition count at a query's first start permanently fixes its state partitioning. In local mode
    it is capped at the number of cores, since extra state stores only add files.
    """
    sc = spark.sparkContext
    settings = {
        name: spark.conf.get(name, default) for name, default in STATE_SETTINGS.items()
    }
    if sc.master.startswith("local"):
        num_partitions = min(
            int(spark.conf.get(SHUFFLE_PARTITIONS)), sc.defaultParallelism
        )
        settings |= {**LOCAL_SETTINGS, SHUFFLE_PARTITIONS: str(num_partitions)}
    with session_settings(spark, settings):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
