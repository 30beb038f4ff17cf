"""Read the account roster and match landed files to accounts."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, explode_outer, lit

from almoner.sources.tables import literal_array, source_scan

# A file matches an account if its name contains this marker immediately followed by the account code.
FILE_NAME_MARKER = "account_"


class Account(NamedTuple):
    """An account, the client who owns it, and whether it is included in the warehouse export."""

    account_code: str
    client_code: str
    exported: bool


def read_accounts(spark: SparkSession, data_dir: str) -> list[Account]:
    """Collect the roster's accounts, sorted by code. The roster is configuration, and does not grow with the data."""
    rows = (
        source_scan(spark, data_dir, "account_roster")
        .select(*Account._fields)
        .collect()
    )
    return sorted(Account(*row) for row in rows)


def read_account_codes(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the account codes in the roster."""
    return [account.account_code for account in read_accounts(spark, data_dir)]


def account_files(files: DataFrame) -> DataFrame:
    """Filter to files whose name contains the account marker, whether or not the account is in the roster."""
    return files.filter(col("file_name").contains(FILE_NAME_MARKER))


def account_file_pattern(codes: Sequence[str]) -> str:
    """Build an unanchored regex that matches the file names of the given accounts and no others."""
    return "|".join(re.escape(FILE_NAME_MARKER + code) for code in codes) or "(?!)"


def matching_account_codes(codes: Sequence[str]) -> Column:
    """Return the codes that match a file's name. One code can be a prefix of another, so several may match."""
    file_name = col("file_name")
    marker = lit(FILE_NAME_MARKER)
    return F.filter(
        literal_array(codes, "string"),
        lambda code: file_name.contains(concat(marker, code)),
    )


def match_files_to_accounts(files: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return each file that matches any of ``codes`` once, listing the matching codes in ``accounts``."""
    return (
        account_files(files)
        .withColumn("accounts", matching_account_codes(codes))
        .filter("size(accounts) > 0")
    )


def explode_accounts(matched_files: DataFrame) -> DataFrame:
    """Explode ``accounts`` into one row per file and matching ``account_code``."""
    return matched_files.withColumn("account_code", explode("accounts")).drop(
        "accounts"
    )


def build_file_match_report(files: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return one row per file and matching account, with a null account for unmatched files.

    ``whole_code`` is false when the code is only a prefix of a longer token in the name, suggesting a false match.
    """
    matches = files.select(
        "file_id", "file_name", matching_account_codes(codes).alias("accounts")
    )
    matches = matches.withColumn("account_code", explode_outer("accounts"))
    whole_code_expr = """exists(
        sequence(1, length(file_name)),
        start -> substr(file_name, start, length(sought)) = sought
                 AND substr(file_name, start + length(sought), 1) NOT RLIKE '[A-Za-z0-9]')"""
    return matches.withColumn(
        "sought", concat(lit(FILE_NAME_MARKER), "account_code")
    ).selectExpr(
        "file_id",
        "account_code",
        "file_name",
        "bigint(size(accounts)) AS claim_count",
        f"{whole_code_expr} AS whole_code",
    )
