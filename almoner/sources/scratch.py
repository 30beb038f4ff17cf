"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from almoner.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created in the innermost ``working_copies`` block, if any.
_WORKING_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("working_folders")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder. It may be left unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="almoner-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_schema(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named catalog schema located under the checkpoint folder."""
    schema = f"{prefix}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {schema} LOCATION {{home}}", home=scratch_path(spark, prefix)
    )
    return schema


def create_working_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing ``working_copies`` block exits, or else on application exit."""
    folder = TemporaryFolder(spark, f"{checkpoint_root(spark)}/step")
    _WORKING_FOLDERS.get([]).append(folder)
    return folder.path


@contextmanager
def working_copies() -> Iterator[None]:
    """Delete the working folders created in this block on exit. They must not be read afterwards."""
    folders: list[TemporaryFolder] = []
    token = _WORKING_FOLDERS.set(folders)
    try:
        yield
    finally:
        _WORKING_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet to a folder from ``create_working_folder`` and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(frame, create_working_folder(frame.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate working folders."""
    folder = create_working_folder(spark)
    with working_copies():
        return _materialize_to_parquet(compute(), folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _materialize_to_parquet(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder, mode="append")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
