"""Landed files as a table with one row per file: ``file_id``, ``file_name``, ``landed_at``, ``content``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    expr,
    get,
    transform,
    when,
)

from almoner.functions.csv_text import parse_csv_rows, field_value
from almoner.operators.reshape import with_column_computed_once
from almoner.sources.tables import literal_array


def file_regex_select(files: DataFrame, pattern: str) -> DataFrame:
    """Keep the files whose name contains a match for the regex. Anchor it to match whole names."""
    return files.filter(col("file_name").rlike(pattern))


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's CSV content and add:

    * ``rows``: all records, also split into the ``header`` and the remaining ``records``;
    * ``records_before``: the record offset, always 0 because each row holds a whole file;
    * ``row_count``: the number of records after the header;
    * ``malformed``: whether a quote is unclosed or a record's field count differs from the header's.

    An empty file has a null header and is not malformed.
    """
    return with_column_computed_once(
        files, "rows", parse_csv_rows("content")
    ).selectExpr(
        "*",
        "get(rows, 0) AS header",
        "slice(rows, 2, size(rows)) AS records",
        "0L AS records_before",
        "bigint(greatest(size(rows) - 1, 0)) AS row_count",
        "exists(rows, fields -> fields IS NULL OR size(fields) <> size(rows[0])) AS malformed",
    )


def explode_records(parsed_files: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode well-formed files into one row per record: ``keep_cols``, a 1-based ``record_no`` and ``fields``."""
    records = parsed_files.filter("NOT malformed").selectExpr(
        "*", "posexplode(records) AS (place, fields)"
    )
    return records.selectExpr(
        *keep_cols, "records_before + place + 1 AS record_no", "fields"
    )


def select_fields_by_name(
    parsed_files: DataFrame, field_names: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Return one row per record of the well-formed files, with ``keep_cols`` and the fields selected by header name.

    A field is null if it is empty or the file lacks the column. For duplicate header names, the first is used.
    """
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in field_names)
    )
    records = explode_records(
        parsed_files.withColumn("positions", positions), *keep_cols, "positions"
    )
    field_cols = (
        field_value(expr(f"get(fields, positions[{i}])")).alias(name)
        for i, name in enumerate(field_names)
    )
    return records.select(*keep_cols, *field_cols)


def header_positions(columns: Sequence[tuple[str, int]]) -> Column:
    """Return the ``header`` index of each (name, occurrence) pair, or null if absent. Both numbers are 0-based."""
    targets = literal_array(
        ({"name": name, "nth": occurrence} for name, occurrence in columns),
        "struct<name string, nth int>",
    )

    def find_position(target: Column) -> Column:
        positions = transform(
            "header", lambda name, index: when(name == target["name"], index)
        )
        return get(array_compact(positions), target["nth"])

    return transform(targets, find_position)
