"""Parse CSV content in a string column, where each value may have its own header.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting, so it can neither parse
these files nor report their errors. The supported dialect is:

* A leading byte-order mark is dropped. Records end with LF or CRLF, and empty lines are skipped.
* A field that starts with a quote may contain commas and line breaks, and ``""`` is an escaped quote. The
  first unescaped quote must end the field; otherwise the quote is treated as *unterminated*.
* Everything else is literal text, including backslashes and leading or trailing spaces.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any input length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = f'"{_QUOTED_TEXT}"'
_PLAIN_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_PLAIN_FIELD})"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?=\r?\n|\z)"
_RECORD_SEPARATOR = r"(?:\A\x{FEFF})?+(?:\r?\n)*+(?!\z)"

# If no record matches, a quote is unterminated: consume the remaining text and capture an empty string.
_NEXT_RECORD = rf"\G{_RECORD_SEPARATOR}(?:({_RECORD})|(?s:.++))"
_NEXT_FIELD = rf"\G({_QUOTED_FIELD}|[^,]*+),"


def split_csv_records(content: Column | str) -> Column:
    """Split CSV text into raw records, header first. An unterminated quote yields a final, empty record."""
    return regexp_extract_all(content, lit(_NEXT_RECORD), 1)


def parse_csv_rows(content: Column | str) -> Column:
    """Parse CSV text into one array of fields per record, header first. Empty fields are ``''``.

    A record with an unterminated quote is null and ends the result, since nothing after it can be parsed reliably.
    """
    return transform(split_csv_records(content), record_fields)


def parse_csv_header(content: Column | str) -> Column:
    """Return the column names, or null if the header is missing or has an unterminated quote."""
    return transform(array(regexp_extract(content, _NEXT_RECORD, 1)), record_fields)[0]


def field_value(field: Column | str) -> Column:
    """Return a data field's value, or null if it is empty, whether or not it was quoted."""
    return nullif(field, lit(""))


def opens_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def closes_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field either ends its record or makes it malformed."""
    return line.contains('"') & ~opens_quote(concat(lit('"'), line))


def closes_quote_properly(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field ends both the field and its record with valid syntax."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def record_fields(record: Column) -> Column:
    """Split a record from ``split_csv_records`` into fields. Return null if it has an unterminated quote."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    unquoted_fields = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted_fields).when(
        record != "", split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
