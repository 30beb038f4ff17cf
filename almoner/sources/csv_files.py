"""Strict CSV readers that use the ``csv_text`` dialect and map fields to columns by header name.

Spark's built-in reader silently corrupts such data even in FAILFAST mode: an unclosed quote consumes the rest of the
file, mixed line endings leak into values, and ``12,50`` becomes 1250. Files are therefore read as text and parsed here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    left,
    lit,
    lower,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from almoner.functions.csv_text import field_value, record_fields
from almoner.functions.text import deduplicate_column_names
from almoner.operators.reshape import with_column_computed_once
from almoner.sources.csv_pieces import csv_pieces
from almoner.sources.file_scans import FileScan, Paths
from almoner.sources.landing import header_positions
from almoner.sources.schemas import RAW_SCHEMAS

# Comma-delimited with a header row, minimal quoting and quotes escaped by doubling. Whitespace is preserved.
DIALECT = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Required format for each data type. A cast alone would round, pad or truncate nonconforming values.
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
VALUE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "decimal(18,2)": r"-?[0-9]+(\.[0-9]{1,2}0*)?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6}0*)?Z?",
}

MALFORMED_MESSAGE = "Malformed CSV"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a new folder. Every value except the empty string round-trips unchanged."""
    df.write.options(**DIALECT, emptyValue="", timestampNTZFormat=TIMESTAMP_FORMAT).csv(
        path
    )


def csv_reject_bad_lines(
    spark: SparkSession, paths: Paths, schema: StructType
) -> DataFrame:
    """Read the schema's columns, regardless of their order and case in each file's header.

    A missing column, an unclosed quote, a wrong field count or a malformed value fails the read.
    """
    chunks_df = _read_file_chunks(spark, paths)
    chunks_df = chunks_df.withColumn(
        "header", transform("header", lambda name: lower(name))
    )
    column_names = [name.lower() for name in schema.names]
    missing_columns = array_join(array_except(lit(column_names), "header"), ", ")
    chunks_df = chunks_df.withColumn(
        "header",
        _value_or_raise(
            "header", missing_columns == "", lit("the header lacks "), missing_columns
        ),
    )
    return _map_fields_to_columns(
        chunks_df, [(name, 0) for name in column_names], schema
    )


def csv_scan_strings(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files with arbitrary headers as string columns, aligned by name. Empty and missing fields are null.

    Only distinct headers are collected to the driver. Malformed records fail the read, as in ``csv_reject_bad_lines``.
    """
    chunks_df = _read_file_chunks(spark, paths)
    headers = (
        chunks_df.groupBy("header")
        .agg(F.min("path").alias("path"))
        .select("path", "header")
        .collect()
    )
    occurrences = (
        (name, header[:i].count(name))
        for _, header in sorted(headers)
        for i, name in enumerate(header)
    )
    columns = list(dict.fromkeys(occurrences))
    column_names = deduplicate_column_names(name for name, _ in columns)
    return _map_fields_to_columns(
        chunks_df,
        columns,
        StructType([StructField(name, StringType()) for name in column_names]),
    )


def csv_scan_records(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return each record's ``fields``, still quoted, with its file's ``header``. Malformed records fail the read."""
    chunks_df = _read_file_chunks(spark, paths)
    return _validate_records(chunks_df.withColumn("width", size("header"))).select(
        "header", "fields"
    )


def crm_csv_scan(spark: SparkSession, paths: Paths, table: str) -> DataFrame:
    """Read a CSV export of a CRM table using that table's schema."""
    return csv_reject_bad_lines(spark, paths, StructType.fromDDL(RAW_SCHEMAS[table]))


def _read_file_chunks(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return each chunk's file ``path``, ``header`` and unparsed ``records``. Empty files produce no rows."""
    chunks_df, _ = csv_pieces(FileScan(spark, paths))
    header = record_fields(
        _value_or_raise("header", col("is_utf8"), lit("the text is not UTF-8"))
    )
    validated_header = _value_or_raise(
        header, header.isNotNull(), lit("a quote in the header stays open")
    )
    return chunks_df.filter("header IS NOT NULL").select(
        "path", validated_header.alias("header"), "records"
    )


def _map_fields_to_columns(
    chunks_df: DataFrame, columns: Sequence[tuple[str, int]], schema: StructType
) -> DataFrame:
    """Return one row per record, mapping each (header name, occurrence) pair in ``columns`` to a schema column."""
    indexed_df = chunks_df.select(
        "path",
        size("header").alias("width"),
        header_positions(columns).alias("at"),
        "records",
    )
    # Extract each field once. Repeating the extraction makes the generated method too large for the JVM to compile.
    raw_columns = {
        f"text_{i}": field_value(get("fields", col("at")[i]))
        for i in range(len(columns))
    }
    typed_columns = (
        _cast_field(col(name), field).alias(field.name)
        for name, field in zip(raw_columns, schema)
    )
    return _validate_records(indexed_df).withColumns(raw_columns).select(*typed_columns)


def _validate_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record with its ``fields``, failing unless the field count equals the file's ``width``."""
    records_df = chunks_df.withColumn("record", explode("records"))
    fields = record_fields(col("record"))
    is_valid = array_size("fields") == col("width")
    message_parts = lit("a quote stays open or the field count is wrong in "), left(
        "record", lit(200)
    )
    return with_column_computed_once(
        with_column_computed_once(records_df, "fields", fields),
        "fields",
        _value_or_raise("fields", is_valid, *message_parts),
    )


def _cast_field(text: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return text
    type_name = field.dataType.simpleString()
    value = when(
        text.rlike(rf"\A{VALUE_PATTERNS[type_name]}\z"), text.try_cast(field.dataType)
    )
    return coalesce(
        value,
        _value_or_raise(
            lit(None), text.isNull(), lit(f"{field.name} is not a {type_name}: "), text
        ),
    )


def _value_or_raise(
    value: Column | str, condition: Column, *message_parts: Column
) -> Column:
    """Return ``value`` if ``condition`` is true; otherwise fail the job with the file path and error message."""
    error = raise_error(
        concat(lit(f"{MALFORMED_MESSAGE} in "), "path", lit(": "), *message_parts)
    )
    return when(condition, col(value) if isinstance(value, str) else value).otherwise(
        error
    )
