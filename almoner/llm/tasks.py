"""Helpers for running vectorized code on Spark executors, over Arrow batch slices that fit in the CPU cache."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from almoner.functions.text import deduplicate_column_names
from almoner.llm.arrays import list_offsets, batch_slices, utf8_bytes
from almoner.operators.reshape import with_column_computed_once
from almoner.session import session_settings
from almoner.sources.files import TemporaryFolder
from almoner.sources.scratch import checkpoint_root

SLICE_BYTES = 256 << 10

# Limit batch size: a worker holds several copies of a batch and its result, and token ids are larger than their text.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to all executors, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    package = Path(__file__).resolve().parents[1]
    # If the library was imported from an archive, it was submitted with the application and executors already have it.
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, f"{checkpoint_root(spark)}/library")
    path = f"{folder.path}/{folder.path.rpartition('/')[2]}.zip"
    folder.create_file(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder.absolute(path))
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def whole_text(text: Column | str = "text") -> Column:
    """Return text that is safe to decode, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def batch_udf(
    func: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF that processes each batch in slices.

    Each slice holds at most ``slice_size`` bytes or list elements in its first argument, or else a single row.
    """
    prepare_workers(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = _row_slices(columns[0], slice_size)
        result = pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )
        # Workers are reused across tasks, and the memory pools would otherwise retain their peak allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return result

    return arrow_udf(apply_in_slices, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after making this library available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``slice_size`` bytes of ``text``, or else a single row."""
    for batch in batches:
        for rows in _row_slices(batch["text"], slice_size):
            yield batch[rows]


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the DataFrame's existing columns."""
    return deduplicate_column_names([f"_{name}" for name in names], df.columns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once even if a later filter uses them."""
    [temp_col] = make_temp_column_names(df, "result")
    df = with_column_computed_once(df, temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each step's shuffle files as soon as the step has written its result to shared storage."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _row_slices(column: pa.Array, size: int) -> Iterator[slice]:
    return batch_slices(
        (
            list_offsets(column)
            if pa.types.is_list(column.type)
            else utf8_bytes(column)[1]
        ),
        size,
    )
