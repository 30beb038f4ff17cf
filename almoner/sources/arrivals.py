"""File-based incremental ingestion of raw tables, so each row is processed exactly once however late it arrives."""

import math

from almoner.sources.files import FileSystem, escape_glob
from almoner.sources.tables import source_scan, table_path
from almoner.sources.warehouse import Warehouse


class SourceRewritten(RuntimeError):
    """Raised when previously ingested rows were updated or deleted, so appending new rows is not enough."""

    def __init__(self, path: str):
        super().__init__(
            f"Rows of {path} were changed or removed. Restore them, or start over in a new warehouse."
        )


def prepare_stream_folder(
    warehouse: Warehouse, data_dir: str, table: str, num_files: int = 1
) -> str:
    """Return an append-only folder for a raw table, in which new rows always appear as new files.

    A table stored as a folder is used directly. A single-file table is mirrored in the warehouse; whenever it changes,
    rows missing from the mirror are appended as ``num_files`` files. This also completes an interrupted append.
    """
    spark = warehouse.spark
    path = table_path(warehouse.spark, data_dir, table)
    source_fs = FileSystem(spark, path)
    warehouse_fs = FileSystem(spark, warehouse.root)
    if source_fs.is_folder(path):
        return path
    mirror_path = f"{warehouse.root}/_mirrors/{table}"
    marker_path = f"{mirror_path}/_copied-{source_fs.signature(path)}"
    if not warehouse_fs.exists(marker_path):
        df = source_scan(spark, data_dir, table)
        if warehouse_fs.exists(mirror_path):
            existing_df = spark.read.schema(df.schema).parquet(escape_glob(mirror_path))
            if not existing_df.exceptAll(df).isEmpty():
                raise SourceRewritten(path)
            df = df.exceptAll(existing_df)
        rows_per_file = math.ceil(df.count() / num_files) if num_files > 1 else 0
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            mirror_path, mode="append"
        )
        warehouse_fs.create_text(marker_path, "")
    return mirror_path
