"""Fault injection helpers that make a job fail at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id

from almoner import Warehouse

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(
    table: str, occurrence: int = 1, once_published: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before the table's n-th publish, or just after it if ``once_published``."""
    original_publish = Warehouse.publish
    publish_calls = []

    def patched_publish(warehouse, staged):
        publish_calls.append(staged.table)
        should_fail = staged.table == table and publish_calls.count(table) == occurrence
        if once_published or not should_fail:
            original_publish(warehouse, staged)
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Warehouse, "publish", patched_publish)
        yield


def failing(frame: DataFrame) -> DataFrame:
    """Wrap the DataFrame so that any task that reads one of its rows fails."""
    return frame.filter(
        assert_true(spark_partition_id() < 0, INJECTED_FAILURE_MESSAGE).isNull()
    )


def make_unreadable(path: Path) -> None:
    """Write an invalid Hadoop CRC checksum for a small file, so that any task that reads it fails."""
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )


@contextmanager
def failing_write(table: str) -> Iterator[None]:
    """Inject and expect a task failure while Spark is writing the table's rows."""
    original_stage = Warehouse.stage

    def patched_stage(warehouse, name, df, **kwargs):
        return original_stage(
            warehouse, name, failing(df) if name == table else df, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Warehouse, "stage", patched_stage)
        yield
