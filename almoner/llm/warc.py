"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles, and fetch records by id.

An archive is a directory containing ``bundles/*.warc.zst`` and a Parquet ``index``. Each task attempt writes bundles
under unique names, and Spark commits the index rows of only one attempt, so a lost executor leaves at most some
orphaned files. The directory must also be accessible to Arrow: shared storage, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substring_index,
    to_json,
    when,
)

from almoner.llm.seekable_zstd import SeekableReader, SeekableWriter
from almoner.llm.tasks import map_batches, whole_text
from almoner.operators.reshape import union_all
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.sources.files import FileSystem, escape_glob
from almoner.sources.scratch import materialize, working_copies

FRAME_BYTES = 256 << 10
MAX_WARC_FILE_BYTES = 256 << 20
MAX_WARC_FILE_RECORDS = 100_000
MIN_REVISIT_BYTES = 1000

# The WARC standard's profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame bigint, offset bigint, length bigint"

_LINE_END = "\r\n"
_HEADER_END = b"\r\n\r\n"


class WarcArchive:
    """Reader and writer for the WARC archive stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = FileSystem(spark, folder).absolute(folder)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = MAX_WARC_FILE_BYTES,
    ) -> None:
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``). The archive must not already exist.

        Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the row with the largest ``page_id``
        becomes the response record and the rest become revisit records. Rows tied for that id are all responses, and
        null ids sort lowest. Null html becomes an empty payload, the header for a null id or URL is omitted, and line
        breaks in URLs are percent-encoded. Duplicate rows produce duplicate records with the same id. Other columns
        are ignored.
        """
        payload = whole_text("html").cast("binary")
        df = pages.select(
            col("page_id").cast("bigint"), "url", payload.alias("payload")
        )
        df = df.withColumn("digest", sha1("payload")).withColumn(
            "record_id", _record_id()
        )
        with working_copies():
            records = _with_revisit_target(df).select(
                "record_id", "page_id", _build_record(captured_at or datetime.now(UTC))
            )
            write_partition = partial(
                _write_warc_files, f"{self._folder}/bundles", frame_bytes, bundle_bytes
            )
            map_batches(records, write_partition, INDEX_SCHEMA).write.parquet(
                f"{self._folder}/index"
            )

    def index(self) -> DataFrame:
        """Return each record's location: its bundle, frame, and offset and length within the decompressed frame."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(
            escape_glob(f"{self._folder}/index")
        )

    def read(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or those whose ``record_id`` is in ``record_ids``, fetching only the frames needed.

        Revisit records have a null ``payload``. Their size and digest describe the response in ``refers_to``.
        """
        index_df = self.index()
        if record_ids is not None:
            index_df = salted_join(
                index_df,
                record_ids.select("record_id").distinct(),
                ["record_id"],
                "semi",
            )
        index_df = index_df.select("bundle", "frame", "offset", "length")
        # Set the partition count explicitly, since each index row takes far more work than its size suggests.
        n_tasks = max(
            self._spark.sparkContext.defaultParallelism,
            index_df.select("bundle").distinct().count(),
        )
        index_df = index_df.repartition(
            n_tasks, "bundle", expr("frame DIV 8")
        ).sortWithinPartitions("bundle", "frame")
        fetch_partition = partial(_fetch_records, f"{self._folder}/bundles")
        records = map_batches(
            index_df,
            fetch_partition,
            "header string, http_header string, payload binary",
        )

        def extract_field(name: str, header_col: str = "header") -> Column:
            return get(
                regexp_extract_all(header_col, lit(f"\r\n{name}: ([^\r]*)"), 1), 0
            )

        return records.select(
            btrim(extract_field("WARC-Record-ID"), lit("<>")).alias("record_id"),
            extract_field("WARC-Type").alias("record_type"),
            extract_field("Page-ID").cast("bigint").alias("page_id"),
            extract_field("WARC-Target-URI").alias("url"),
            btrim(extract_field("WARC-Refers-To"), lit("<>")).alias("refers_to"),
            substring_index(extract_field("WARC-Payload-Digest"), ":", -1).alias(
                "payload_digest"
            ),
            extract_field("Content-Length", "http_header")
            .cast("bigint")
            .alias("payload_bytes"),
            when(extract_field("WARC-Type") == "response", col("payload")).alias(
                "payload"
            ),
        )

    def summary(self) -> DataFrame:
        """Read the full archive and summarize each record from the payload actually stored for it.

        Size and digest are computed from the record's own payload or, for a revisit, from the referenced response.
        ``refers_to`` is that response's ``page_id``.
        """
        stats = struct(
            length("payload").cast("bigint").alias("size"),
            sha1("payload").alias("sha1"),
            "page_id",
        )
        records = materialize(
            self.read().select(
                "record_id", "record_type", "refers_to", stats.alias("own")
            )
        )
        responses = records.filter("refers_to IS NULL")
        revisits = records.filter("refers_to IS NOT NULL")
        targets = responses.selectExpr(
            "record_id AS refers_to", "own AS held"
        ).distinct()
        resolved_revisits = salted_join(revisits, targets, ["refers_to"], "left")
        return union_all(
            responses.withColumn("held", col("own")), resolved_revisits
        ).selectExpr(
            "own.page_id",
            "held.size AS payload_bytes",
            "held.sha1 AS payload_digest",
            "record_type",
            "IF(record_type = 'revisit', held.page_id, NULL) AS refers_to",
        )


def _record_id() -> Column:
    """Build a name-based UUID from the page id, URL and digest, so ids are deterministic across retries and runs."""
    hex_digest = sha1(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-5$3-8$4-$5"
    )


def _with_revisit_target(df: DataFrame) -> DataFrame:
    """Add the ``response`` each row revisits, if any. Aggregates without payloads and joins only duplicate digests."""
    digests = materialize(
        df.filter(length("payload") >= MIN_REVISIT_BYTES).drop("payload")
    )
    response = F.max(struct("page_id", "record_id", "url")).alias("response")
    groups = digests.groupBy("digest").agg(response, count("*").alias("copies"))
    duplicates = materialize(groups.filter("copies > 1").drop("copies"))
    joined_df = salted_join(
        df, duplicates, ["digest"], "left", find_hot_keys(digests, ["digest"])
    )
    return joined_df.withColumn(
        "response", expr("IF(page_id <=> response.page_id, NULL, response)")
    )


def _build_record(captured_at: datetime) -> Column:
    """Serialize a row as a WARC record. The content block is an HTTP response, or just its header for a revisit."""
    is_revisit = col("response").isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    block = concat(_build_header("HTTP/1.1 200 OK", http_fields), body)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": concat(lit("<"), "record_id", lit(">")),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _escape_newlines("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": concat(lit("<"), "response.record_id", lit(">")),
        "WARC-Refers-To-Target-URI": _escape_newlines("response.url"),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(block),
    }
    return concat(_build_header("WARC/1.1", fields), block, lit(_HEADER_END)).alias(
        "record"
    )


def _build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(start_line), *lines, lit(_LINE_END)).cast("binary")


def _escape_newlines(url_col: str) -> Column:
    return regexp_replace(
        regexp_replace(make_valid_utf8(url_col), "\r", "%0D"), "\n", "%0A"
    )


def _write_warc_files(
    folder: str, frame_bytes: int, bundle_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's records into bundles, yielding each bundle's index rows once it is complete."""
    fs, path = _resolve_filesystem(folder)
    rows = _rows(batches)
    for first_row in rows:
        fs.create_dir(path)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        record_ids = []
        page_ids = []
        locations = []
        with fs.open_output_stream(f"{path}/{bundle}", compression=None) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for row in chain([first_row], rows):
                record_ids.append(row["record_id"])
                page_ids.append(row["page_id"])
                locations.append(
                    (bundle, *writer.add(row["record"]), len(row["record"]))
                )
                if (
                    stream.tell() >= bundle_bytes
                    or len(locations) >= MAX_WARC_FILE_RECORDS
                ):
                    break
            writer.finish()
        columns = [
            pa.array(record_ids),
            pa.array(page_ids, pa.int64()),
            *map(pa.array, zip(*locations)),
        ]
        yield pa.record_batch(
            columns, ["record_id", "page_id", "bundle", "frame", "offset", "length"]
        )


def _fetch_records(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch the WARC header, HTTP header and payload for each index row. Input must be sorted by bundle and frame."""
    fs, path = _resolve_filesystem(folder)
    for bundle, bundle_rows in groupby(_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle}") as stream:
            reader = SeekableReader(stream)
            for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                content = reader.frame(frame)
                records = (
                    content[row["offset"] : row["offset"] + row["length"]]
                    for row in frame_rows
                )
                yield pa.RecordBatch.from_pylist(list(map(_parse_record, records)))


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(_HEADER_END)
    length_match = re.search(rb"\r\nContent-Length: (\d+)", header)
    if (
        not header.startswith(b"WARC/")
        or not length_match
        or rest[int(length_match[1]) :] != _HEADER_END
    ):
        raise ValueError("The index does not point at a whole WARC record.")
    http_header, _, payload = rest[: int(length_match[1])].partition(_HEADER_END)
    return {
        "header": header.decode(),
        "http_header": http_header.decode(),
        "payload": payload,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop directory URI to an Arrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", folder), safe="/:@")
    )
