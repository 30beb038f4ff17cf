"""Read a folder of saved feed documents with the ``station_feed`` schema, so station jobs can use either source.

Each file holds one document, which may span multiple lines::

    <folder>/area=<area>/<fetch_id>~<object_name>.json

The area directory is optional and may be nested at any depth. The fetch ID is also optional, as in any ``DropFolder``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    try_validate_utf8,
)

from almoner.plans.stations.feeds import INFORMATION, STATUS
from almoner.sources.drop_folder import DropFolder
from almoner.sources.file_scans import percent_decode

# Pass ``documents:FOLDER`` as the data directory to read saved JSON documents instead of tables.
DOCUMENTS_PREFIX = "documents:"


def read_feed_folder(
    spark: SparkSession, folder: str, objects: Sequence[str] = (STATUS, INFORMATION)
) -> DataFrame:
    """Return one row per saved document for the given feed objects. Other files are not opened.

    ``fetched_at`` is the file modification time. ``body`` is null, and the document counts as unreadable, if the file
    is empty, is not valid UTF-8 or exceeds the 2 GB limit for a single value.
    """
    return _files_to_feed(
        DropFolder(spark, folder).contents(_file_name_pattern(objects))
    )


def feed_folder_stream(
    spark: SparkSession, folder: str, objects: Sequence[str], max_files: int
) -> DataFrame:
    """Stream the rows of ``read_feed_folder`` as files arrive, skipping empty files and those over the size limit."""
    return _files_to_feed(
        DropFolder(spark, folder).content_stream(_file_name_pattern(objects), max_files)
    )


def _file_name_pattern(objects: Sequence[str]) -> str:
    return rf"\A({'|'.join(map(re.escape, objects))})\.json\z"


def _files_to_feed(files_df: DataFrame) -> DataFrame:
    area = get(regexp_extract_all("path", lit(r"\A.*/area=([^/]*)/")), 0)
    return files_df.select(
        col("file_id").alias("fetch_id"),
        percent_decode(percent_decode(area)).alias("area"),
        regexp_replace("file_name", r"\.json\z", "").alias("object_name"),
        col("landed_at").alias("fetched_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )
