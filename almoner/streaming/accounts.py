"""Incremental ingestion of account files from a landing table or a drop folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    concat_ws,
    expr,
    lit,
    sha2,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from almoner.functions.csv_text import field_value
from almoner.operators.incremental import read_table_or_empty, filter_new_rows
from almoner.operators.skew import salted_join
from almoner.plans.accounts.roster import (
    match_files_to_accounts,
    account_file_pattern,
    explode_accounts,
)
from almoner.session import run_concurrently
from almoner.sources.drop_folder import FILE_KEY, DropFolder
from almoner.sources.landing import explode_records, parse_files
from almoner.sources.scratch import cached, materialize, materialize_result
from almoner.sources.tables import literal_table
from almoner.sources.warehouse import Warehouse
from almoner.streaming.runner import MAX_FILES_PER_BATCH, batch_writer

RECORDS_TABLE = "live.account_records"
QUARANTINE_TABLE = "quarantine.account_files"
LOG_TABLE = "ingestion_logs.account_file_arrivals"

FILE_DEDUP_KEY = ["file_name", "content_hash"]
OUTCOMES = ("loaded", "rejected", "skipped")


def ingest_writer(
    warehouse: Warehouse, files: DataFrame, codes: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that loads, rejects or skips each file matching an account, and logs the outcome.

    The log is written last and also serves as the state for deduplicating by file name and content hash.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_files(batch_df.withColumn("content_hash", sha2("content", 256)))
        parsed = parsed.withColumn(
            "content", expr("if(malformed, content, NULL)")
        ).drop("rows")
        with cached(parsed):
            classified = _with_outcomes(warehouse, parsed)
            _write_batch(
                warehouse, classified, classified.filter("outcome = 'loaded'"), batch_id
            )

    return batch_writer(
        warehouse, LOG_TABLE, match_files_to_accounts(files, codes), write_batch
    )


def folder_ingest_writer(
    warehouse: Warehouse,
    folder: DropFolder,
    codes: Sequence[str],
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataStreamWriter:
    """Build the equivalent of ``ingest_writer`` for drop folder files of any size.

    The stream carries only paths, so a file can be split across tasks. Since no task reads a large file in full,
    files of all sizes are deduplicated by name, header and records, and malformed files are rejected on every
    delivery. The quarantine table stores only their metadata; the content stays in the folder.
    """
    pattern = account_file_pattern(codes)
    empty_log = literal_table(warehouse.spark, [], "file_id bigint, file_name string")

    def write_batch(paths: DataFrame, batch_id: int) -> None:
        processed_files = read_table_or_empty(warehouse, LOG_TABLE, empty_log).select(
            *FILE_KEY
        )
        chunks = materialize_result(
            warehouse.spark,
            lambda: folder.arrived_pieces(paths, pattern, processed_files),
        )
        files = materialize(
            match_files_to_accounts(_aggregate_file_chunks(chunks), codes)
        )
        classified = materialize(_with_outcomes(warehouse, files))
        loaded = salted_join(
            chunks,
            classified.filter("outcome = 'loaded'").select(*FILE_KEY, "accounts"),
            FILE_KEY,
        )
        _write_batch(warehouse, classified, loaded, batch_id)

    return batch_writer(
        warehouse, LOG_TABLE, folder.path_stream(pattern, max_files), write_batch
    )


def ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Return file counts by outcome and the number of rows loaded for each account."""
    file_counts = (
        expr(f"count_if(outcome = '{outcome}') AS files_{outcome}")
        for outcome in OUTCOMES
    )
    rows_loaded = expr("sum(if(outcome = 'loaded', row_count, 0)) AS rows_loaded")
    return (
        warehouse.read(LOG_TABLE).groupBy("account_code").agg(*file_counts, rows_loaded)
    )


def _aggregate_file_chunks(chunks: DataFrame) -> DataFrame:
    """Return one row per file. The content hash sums (index, record) hashes, so chunk boundaries do not affect it."""
    record_hashes = "transform(records, (fields, place) -> xxhash64(records_before + place, fields))"
    chunk_hash = expr(
        f"aggregate({record_hashes}, CAST(0 AS decimal(38)), (total, hash) -> total + hash)"
    )
    fingerprint = concat_ws(
        ":", F.max(xxhash64("header")), coalesce(F.sum(chunk_hash), lit(0))
    )
    return chunks.groupBy(*FILE_KEY).agg(
        F.max("landed_at").alias("landed_at"),
        F.max("row_count").alias("row_count"),
        bool_or("malformed").alias("malformed"),
        when(~bool_or("malformed"), sha2(fingerprint, 256)).alias("content_hash"),
        lit(None).cast("string").alias("content"),
    )


def _with_outcomes(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Add the ``outcome`` column. Files with a null ``content_hash`` are never treated as duplicates."""
    unique_files = materialize(
        _deduplicate_files(warehouse, files.filter("content_hash IS NOT NULL"))
    )
    outcome = """CASE WHEN is_first IS NULL AND content_hash IS NOT NULL THEN 'skipped'
                      WHEN malformed THEN 'rejected'
                      ELSE 'loaded' END"""
    return files.join(unique_files, FILE_KEY, "left").withColumn(
        "outcome", expr(outcome)
    )


def _write_batch(
    warehouse: Warehouse, classified: DataFrame, loaded: DataFrame, batch_id: int
) -> None:
    """Append the records of the ``loaded`` files, quarantine rejected files, then log all ``classified`` files."""
    file_columns = ("account_code", "file_id", "file_name", "landed_at")
    classified = explode_accounts(classified)
    records = _extract_records(explode_accounts(loaded))
    rejected = classified.filter("outcome = 'rejected'").select(
        *file_columns, "content"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            RECORDS_TABLE, records, batch_id, partition_by=["account_code"]
        ),
        lambda: warehouse.append(QUARANTINE_TABLE, rejected, batch_id),
    )
    warehouse.append(
        LOG_TABLE,
        classified.select(*file_columns, "content_hash", "outcome", "row_count"),
        batch_id,
    )


def _deduplicate_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return one file per name and content hash, excluding those processed in earlier batches."""
    unique_files = files.groupBy(*FILE_DEDUP_KEY).agg(F.min("file_id").alias("file_id"))
    if warehouse.exists(LOG_TABLE):
        processed_files = warehouse.read(LOG_TABLE).filter(
            "outcome <> 'skipped' AND content_hash IS NOT NULL"
        )
        unique_files = filter_new_rows(unique_files, processed_files, FILE_DEDUP_KEY)
    return unique_files.selectExpr(*FILE_KEY, "true AS is_first")


def _extract_records(files: DataFrame) -> DataFrame:
    """Explode files into records, keeping the header on each record because headers vary between files."""
    records = explode_records(files, "account_code", "file_id", "header")
    return records.withColumn("fields", transform("fields", field_value))
