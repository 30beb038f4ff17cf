"""Round-trip tests for WARC bundles. All pages are synthetic."""

import hashlib
import io
from collections import Counter
from datetime import UTC, datetime
from random import Random

import pytest
import zstandard

from almoner.llm.seekable_zstd import SeekableReader, SeekableWriter
from almoner.llm.warc import WarcArchive
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def write_archive(spark, output_dir, rows, **options):
    archive = WarcArchive(spark, str(output_dir))
    archive.write(
        with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2)),
        **options,
    )
    return archive


def decompress(content):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .readall()
    )


def test_frames_are_readable_individually_or_as_standard_zstd_stream():
    stream = io.BytesIO()
    records = [b"a" * 30, b"b" * 30, b"c" * 500, b"d"]
    writer = SeekableWriter(stream, frame_bytes=100)
    assert list(map(writer.add, records)) == [(0, 0), (0, 30), (1, 0), (2, 0)]
    writer.finish()
    assert SeekableReader(stream).frame(1) == records[2] and decompress(
        stream.getvalue()
    ) == b"".join(records)
    assert stream.getvalue().endswith(b"\x03\0\0\0\0\xb1\xea\x92\x8f")
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(stream.getvalue()[:-1]))


def test_edge_case_and_long_pages_round_trip(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        random_text(Random(12), 200_000),
    ]
    rows = [(i, f"http://site.example/é/{i}", body) for i, body in enumerate(bodies)]
    rows += [(None, None, "x"), (None, None, "x"), (-1, "", "y")]
    archive = write_archive(
        spark, tmp_path / "odd name%20", rows, frame_bytes=900, bundle_bytes=1000
    )
    actual = Counter(
        (row.page_id, row.url, row.payload.decode()) for row in archive.read().collect()
    )
    assert actual == Counter((page_id, url, html or "") for page_id, url, html in rows)
    assert archive.index().select("bundle").distinct().count() > 2


def test_duplicate_payloads_of_at_least_1000_bytes_become_revisits_of_max_id(
    spark, tmp_path, as_if_large
):
    large, small = "é" * 500, "x" * 999
    rows = [
        *((page_id, "u", large) for page_id in [*range(300), 299, None]),
        (400, "u", small),
        (401, "u", small),
    ]
    archive = write_archive(spark, tmp_path, rows)
    payloads = large.encode(), small.encode()
    large_metadata, small_metadata = (
        (len(payload), hashlib.sha1(payload).hexdigest()) for payload in payloads
    )
    expected = [
        (page_id, *large_metadata, "revisit", 299) for page_id in [*range(299), None]
    ]
    expected += [(299, *large_metadata, "response", None)] * 2
    expected += [(page_id, *small_metadata, "response", None) for page_id in (400, 401)]
    assert Counter(map(tuple, archive.summary().collect())) == Counter(expected)
    stored = b"".join(
        decompress(path.read_bytes()) for path in tmp_path.glob("bundles/*.warc.zst")
    )
    assert stored.count(large.encode()) == 2


def test_index_lookup_reads_only_requested_frames(spark, tmp_path):
    archive = write_archive(
        spark,
        tmp_path,
        [(page_id, "u", f"page {page_id}") for page_id in range(40)],
        frame_bytes=1500,
    )
    requested_df = archive.index().filter("frame = 1")
    for path in tmp_path.glob("bundles/*.warc.zst"):
        # Corrupt the first frame of each bundle to verify that it is never decompressed.
        path.write_bytes(b"damaged" + path.read_bytes()[7:])
    actual = sorted(archive.read(requested_df).select("page_id", "payload").collect())
    assert actual and actual == sorted(
        (row.page_id, b"page %d" % row.page_id) for row in requested_df.collect()
    )


def test_record_conforms_to_warc_spec_when_url_contains_crlf(spark, tmp_path):
    write_archive(
        spark,
        tmp_path,
        [(1, "u\r\nWARC-Type: x", "hi")],
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )
    [bundle] = tmp_path.glob("bundles/*.warc.zst")
    header, _, block = decompress(bundle.read_bytes()).decode().partition("\r\n\r\n")
    version, *lines = header.split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Type"], fields["WARC-Date"]) == (
        "WARC/1.1",
        "response",
        "2024-05-06T00:00:00Z",
    )
    assert fields["WARC-Target-URI"] == "u%0D%0AWARC-Type: x"
    assert (
        block.endswith("\r\n\r\nhi\r\n\r\n")
        and int(fields["Content-Length"]) == len(block) - 4
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(spark, tmp_path, []).summary().collect() == []
