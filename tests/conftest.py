"""Fixtures shared by all tests."""

import os
from datetime import UTC
from pathlib import Path
from urllib.parse import quote

import pytest

from almoner import Warehouse, build_session
from almoner.session import session_settings
from almoner.sources import csv_pieces
from almoner.sources.scratch import materialize
from almoner.sources.tables import source_scan
from tests.datasets import (
    LARGE_INPUT_SETTINGS,
    write_empty_tables,
    write_folder,
    write_messy_tables,
)

# Test queries are too short-lived to benefit from the optimising JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone far from UTC to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tiny_dir, tmp_path_factory):
    return write_messy_tables(tiny_dir, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def in_blocks(spark, monkeypatch):
    """Return a function that forces all files through the large-file read path with a given block size in bytes."""

    def set_block_size(block_size):
        monkeypatch.setattr(csv_pieces, "WHOLE_FILE_BYTES", 0)
        monkeypatch.setattr(csv_pieces, "PIECE_BYTES", max(1, block_size // 3))
        monkeypatch.setattr(csv_pieces, "BLOCK_LINES", max(2, block_size // 40))
        scan_settings = {
            "spark.sql.files.maxPartitionBytes": str(block_size),
            "spark.sql.files.maxPartitionNum": "8",
        }

        # Use tiny blocks only for the line scan. Reading materialized data that way would be far too slow.
        def patched_materialize(df):
            with session_settings(
                spark, scan_settings if "opens" in df.columns else {}
            ):
                return materialize(df)

        monkeypatch.setattr(csv_pieces, "materialize", patched_materialize)

    return set_block_size


@pytest.fixture(scope="session")
def messy_folder(spark, messy_dir, tmp_path_factory):
    """Write the landed files in ``messy_dir`` to a drop folder, with modification times set to ``landed_at``."""
    folder = tmp_path_factory.mktemp("drop")
    for file in source_scan(spark, messy_dir, "landed_files").collect():
        name = f"{file.file_id}~{quote(file.file_name)}"
        write_folder(folder, {name: file.content})
        os.utime(
            folder / name, (0, int(file.landed_at.replace(tzinfo=UTC).timestamp()))
        )
    return str(folder)
