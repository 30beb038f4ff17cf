"""Inspect account files without loading them: field values, data quality errors and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from almoner.functions.csv_text import parse_csv_header, field_value
from almoner.functions.text import normalize_email
from almoner.operators.quality import check_rules
from almoner.operators.reshape import with_column_computed_once, union_all
from almoner.operators.runs import with_previous_row
from almoner.operators.skew import salted_join, spread
from almoner.plans.accounts.loading import AccountFiles
from almoner.plans.accounts.roster import (
    FILE_NAME_MARKER,
    account_files,
    match_files_to_accounts,
    account_file_pattern,
    explode_accounts,
)
from almoner.sources.drop_folder import DropFolder
from almoner.sources.landing import select_fields_by_name, explode_records, parse_files
from almoner.sources.scratch import materialize, materialize_result

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def parse_account_files(files: AccountFiles) -> DataFrame:
    """Parse all account files into the ``parse_files`` schema. A large drop folder file spans multiple rows."""
    if isinstance(files, DropFolder):
        return files.csv_files(FILE_NAME_MARKER)
    return parse_files(spread(account_files(files), "file_id"))


def parse_files_by_account(files: AccountFiles, codes: Sequence[str]) -> DataFrame:
    """Parse only the files matching ``codes``, like ``parse_account_files``, with a copy per ``account_code``."""
    if isinstance(files, DropFolder):
        return explode_accounts(
            match_files_to_accounts(files.csv_files(account_file_pattern(codes)), codes)
        )
    return explode_accounts(
        parse_files(spread(match_files_to_accounts(files, codes), "file_id"))
    )


def extract_field_values(files: AccountFiles) -> DataFrame:
    """Return one row per field of every well-formed account file, with its raw string value."""
    cells = explode_records(parse_account_files(files), "file_id", "header").selectExpr(
        "file_id",
        "record_no",
        "posexplode(arrays_zip(header, fields)) AS (position, cell)",
    )
    return cells.select(
        "file_id",
        "record_no",
        (col("position") + 1).alias("column_no"),
        col("cell.header").alias("column_name"),
        field_value("cell.fields").alias("value"),
    )


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Return every malformed record in the account files. The header is record 0."""
    malformed = parse_account_files(files).filter("malformed")
    records = malformed.selectExpr(
        "file_id",
        "file_name",
        "array_size(header) AS expected_fields",
        "posexplode(transform(rows, fields -> array_size(fields))) AS (record_no, found_fields)",
    )
    return _select_parse_errors(records)


def find_malformed_folder_records(folder: DropFolder) -> DataFrame:
    """Like ``find_malformed_records``, but for drop folder files of any size.

    A file with invalid UTF-8 gets a ``not_utf8`` row with a null record number.
    """
    chunks = materialize_result(
        folder.spark, lambda: folder.csv_pieces(FILE_NAME_MARKER).filter("malformed")
    )
    records = chunks.filter("header IS NOT NULL").selectExpr(
        "*",
        "size(header) AS expected_fields",
        "posexplode(transform(records, fields -> array_size(fields))) AS (place, found_fields)",
    )
    unclosed_headers = chunks.filter(
        "header IS NULL AND is_utf8 AND row_count IS NOT NULL"
    )
    record_no = expr("coalesce(records_before + place + 1, 0)")
    errors = _select_parse_errors(
        union_all(records, unclosed_headers).withColumn("record_no", record_no)
    )

    # Chunks after an unclosed quote are still parsed, but their results are unreliable, so discard their errors.
    first_unclosed = (
        errors.filter("problem = 'open_quote'")
        .groupBy("file_id")
        .agg(F.min("record_no").alias("last_no"))
    )
    reliable_errors = salted_join(errors, first_unclosed, ["file_id"], "left").filter(
        "last_no IS NULL OR record_no <= last_no"
    )
    encoding_errors = (
        chunks.filter("NOT is_utf8")
        .selectExpr("file_id", "file_name", "'not_utf8' AS problem")
        .distinct()
    )
    return union_all(reliable_errors.drop("last_no"), encoding_errors)


def count_invalid_values(files: AccountFiles, codes: Sequence[str]) -> DataFrame:
    """Count the records in each account's well-formed files that have values unusable downstream."""
    parsed = parse_files_by_account(files, codes)
    records = select_fields_by_name(
        parsed, ["record_id", "email", "gift_date", "amount"], "account_code"
    )
    gift_date = col("gift_date")
    failure_conditions = {
        "no_record_id": col("record_id").isNull(),
        "email_unusable": col("email").isNotNull() & normalize_email("email").isNull(),
        "date_unreadable": gift_date.isNotNull()
        & (~gift_date.rlike(ISO_DATE_PATTERN) | gift_date.try_cast("date").isNull()),
        "amount_unreadable": ~col("amount").rlike(AMOUNT_PATTERN),
    }
    return check_rules(records, failure_conditions, ["account_code"])


def detect_header_changes(files: AccountFiles, codes: Sequence[str]) -> DataFrame:
    """Return the files that add, remove or reorder header columns relative to the account's previous file."""
    if isinstance(files, DropFolder):
        first_chunks = files.csv_pieces(account_file_pattern(codes)).filter(
            "row_count IS NOT NULL"
        )
        with_header = match_files_to_accounts(
            materialize(
                first_chunks.select("file_id", "file_name", "landed_at", "header")
            ),
            codes,
        )
    else:
        with_header = with_column_computed_once(
            match_files_to_accounts(files, codes), "header", parse_csv_header("content")
        )
    headers = explode_accounts(with_header.filter("header IS NOT NULL")).drop(
        "file_name", "content"
    )
    with_previous = with_previous_row(
        headers, ["account_code"], ["landed_at", "file_id"]
    )
    return with_previous.filter("header <> previous.header").selectExpr(
        "account_code",
        "file_id",
        "previous.file_id AS previous_file_id",
        "sort_array(array_except(header, previous.header)) AS added",
        "sort_array(array_except(previous.header, header)) AS removed",
        "array_intersect(header, previous.header) <> array_intersect(previous.header, header) AS reordered",
    )


def _select_parse_errors(records: DataFrame) -> DataFrame:
    error_type = """CASE WHEN found_fields IS NULL THEN 'open_quote'
                      WHEN found_fields > expected_fields THEN 'too_many_fields'
                      WHEN found_fields < expected_fields THEN 'too_few_fields' END"""
    return records.selectExpr(
        "file_id",
        "bigint(record_no) AS record_no",
        "file_name",
        f"{error_type} AS problem",
        "expected_fields",
        "found_fields",
    ).filter("problem IS NOT NULL")
