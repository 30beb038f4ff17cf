"""Load each account's files into its own raw table, and record them in an audit log.

A load has three steps, and its progress is determined entirely from persisted state:

1. Parse all matching files once and stage them by account, large ones in chunks. This freezes the load's file set.
2. Overwrite the table of each account whose files are all well-formed, and label it with the load ID.
3. Append the files of the labelled accounts to the audit log, unless they are already logged.

The staged files are then released, and only the results are kept. The run that staged them also deletes them;
after a restart they remain in the work table's ``unused_folders``.
"""

import dataclasses
import json
import logging
import uuid
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    format_string,
    lit,
    sort_array,
)

from almoner.functions.clock import utc_now
from almoner.functions.text import deduplicate_column_names
from almoner.operators.reshape import union_all
from almoner.plans.accounts.roster import (
    match_files_to_accounts,
    account_file_pattern,
    matching_account_codes,
    explode_accounts,
)
from almoner.session import STEP_FAILURES, run_concurrently
from almoner.sources.drop_folder import DropFolder
from almoner.sources.landing import header_positions, parse_files
from almoner.sources.scratch import working_copies
from almoner.sources.tables import literal_table, source_scan
from almoner.sources.warehouse import WRITE_COLUMN, Warehouse

logger = logging.getLogger(__name__)

# Target tables: the raw table for each account code, and the audit log of loaded files.
RAW_TABLE = "prospects.account_%s_raw_stg"
LOAD_LOG_TABLE = "ingestion_logs.account_file_loads"

# Lineage columns that come first in every raw table: the source file and the record number within it.
FILE_ID_COLUMN = "_file_id"
RECORD_NO_COLUMN = "_record_no"

# Either a table of landed files or a drop folder on the file system.
AccountFiles = DataFrame | DropFolder

OUTCOME_SCHEMA = (
    "account_code string, target_table string, status string, file_count bigint, row_count bigint, "
    "column_names array<string>"
)


@dataclasses.dataclass(frozen=True)
class AccountLoadResult:
    """The load result for one account. ``status`` is ``loaded``, ``failed`` or ``no_files``.

    ``columns`` pairs each column name with its occurrence index, since a header may contain duplicate names.
    """

    account_code: str
    status: str
    file_count: int = 0
    row_count: int | None = None
    columns: Sequence[tuple[str, int]] = ()

    @property
    def loaded(self) -> bool:
        return self.status == "loaded"

    @property
    def target_table(self) -> str:
        return RAW_TABLE % self.account_code


class AccountLoad:
    """A handle to a started load, identified only by its warehouse and load ID."""

    def __init__(self, warehouse: Warehouse, load_id: str):
        self.warehouse = warehouse
        self.load_id = load_id
        self._work_table = f"ingestion_work.load_{load_id}"

    @classmethod
    def start(
        cls,
        warehouse: Warehouse,
        files: AccountFiles,
        codes: Sequence[str],
        load_id: str | None = None,
    ) -> "AccountLoad":
        """Parse and stage the accounts' files, unless this load has already staged them."""
        load = cls(warehouse, load_id or uuid.uuid4().hex)
        codes = sorted(set(codes))
        if not warehouse.exists(load._work_table):
            options = {
                "partition_by": ["account_code"],
                "label": json.dumps({"codes": codes}),
                "is_private": True,
            }
            with working_copies():
                warehouse.replace(
                    load._work_table,
                    explode_accounts(_parse_matched_files(files, codes)),
                    **options,
                )
        elif load._codes != codes:
            raise ValueError(
                f"Load {load.load_id} was started for other accounts: {load._codes}"
            )
        return load

    def finish(self) -> list[AccountLoadResult]:
        """Run the remaining steps, and return the result for every account in the load."""
        if "outcomes" in self._state:
            return list(self.validation.values())
        logged = self._logged_codes()
        pending = [
            code
            for code, result in self.validation.items()
            if result.loaded and code not in logged
        ]
        written = self.write_tables(pending)
        if written or not self.warehouse.exists(LOAD_LOG_TABLE):
            self.write_log(written)
        failed = set(pending) - set(written)
        if not failed:
            results = list(map(dataclasses.astuple, self.validation.values()))
            self.warehouse.release(
                self._work_table, json.dumps({**self._state, "outcomes": results})
            )
        return [
            (
                AccountLoadResult(code, "failed", result.file_count)
                if code in failed
                else result
            )
            for code, result in self.validation.items()
        ]

    @cached_property
    def validation(self) -> dict[str, AccountLoadResult]:
        """The validation result for each account's files, keyed by account code."""
        if (stored := self._state.get("outcomes")) is not None:
            return {
                code: AccountLoadResult(code, *fields, tuple(map(tuple, column_keys)))
                for code, *fields, column_keys in stored
            }
        results = {code: AccountLoadResult(code, "no_files") for code in self._codes}
        for (
            code,
            file_count,
            row_count,
            has_malformed,
            columns,
        ) in _summarize_by_account(self._parsed).collect():
            if has_malformed:
                logger.error(
                    "Account %s has a malformed file, so it keeps its previous table.",
                    code,
                )
                results[code] = AccountLoadResult(code, "failed", file_count)
            else:
                column_keys = tuple(
                    (column.name, column.occurrence) for column in columns
                )
                results[code] = AccountLoadResult(
                    code, "loaded", file_count, row_count, column_keys
                )
        return results

    def write_tables(self, codes: Sequence[str]) -> list[str]:
        """Overwrite the tables of the given valid accounts concurrently, and return the codes that succeeded."""
        steps = [partial(self._write_table, self.validation[code]) for code in codes]
        return [
            code
            for code, succeeded in zip(
                codes, run_concurrently(self.warehouse.spark, *steps)
            )
            if succeeded
        ]

    def write_log(self, codes: Sequence[str]) -> None:
        """Record the files of the given loaded accounts in the audit log, in a single atomic append."""
        files = self._parsed.filter(col("account_code").isin(list(codes)))
        self.warehouse.append(
            LOAD_LOG_TABLE, build_audit_log(files, self.load_id, utc_now())
        )

    def log_rows(self) -> DataFrame:
        """Return the audit log rows for this load."""
        return self.warehouse.read(LOAD_LOG_TABLE).filter(
            col("load_id") == self.load_id
        )

    def reconcile(self) -> DataFrame:
        """Return each logged account's table row count alongside the file and record counts in the audit log."""
        count_dfs = [
            self.log_rows().selectExpr("account_code", "0L AS table_rows", "row_count")
        ]
        for code in self._logged_codes():
            table = self.warehouse.read(RAW_TABLE % code)
            count_dfs.append(
                table.select(lit(code).alias("account_code"), expr("1L AS table_rows"))
            )
        return (
            union_all(*count_dfs)
            .groupBy("account_code")
            .agg(
                F.sum("table_rows").alias("table_rows"),
                count("row_count").alias("log_rows"),
                F.sum("row_count").alias("logged_records"),
            )
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        return self.warehouse.read(self._work_table)

    @property
    def _state(self) -> dict:
        """The persisted state: the load's ``codes`` and, once it has finished, its ``outcomes``."""
        return json.loads(self.warehouse.current_version(self._work_table).label)

    @property
    def _codes(self) -> list[str]:
        return self._state["codes"]

    def _logged_codes(self) -> set[str]:
        if not self.warehouse.exists(LOAD_LOG_TABLE):
            return set()
        return {
            row.account_code
            for row in self.log_rows().select("account_code").distinct().collect()
        }

    def _write_table(self, result: AccountLoadResult) -> bool:
        try:
            current_version = self.warehouse.version(result.target_table)
            if current_version is None or current_version.label != self.load_id:
                files = self._parsed.filter(col("account_code") == result.account_code)
                self.warehouse.replace(
                    result.target_table,
                    _aligned(files, result.columns),
                    label=self.load_id,
                )
        except STEP_FAILURES:
            logger.exception(
                "The table of account %s could not be written.", result.account_code
            )
            return False
        return True


def resolve_input_files(
    spark: SparkSession, data_dir: str, drop_folder: str | None
) -> AccountFiles:
    """Return the drop folder if one is given, otherwise the ``landed_files`` table."""
    return (
        DropFolder(spark, drop_folder)
        if drop_folder
        else source_scan(spark, data_dir, "landed_files")
    )


def load_accounts(
    warehouse: Warehouse,
    files: AccountFiles,
    codes: Sequence[str],
    load_id: str | None = None,
) -> list[AccountLoadResult]:
    """Load and log the given accounts. An account that fails or has no files keeps its previous table.

    Pass the ID of an interrupted load to resume it.
    """
    return AccountLoad.start(warehouse, files, codes, load_id).finish()


def build_load_report(
    spark: SparkSession, results: Sequence[AccountLoadResult]
) -> DataFrame:
    """Convert load results to a DataFrame."""
    rows = (
        {
            **dataclasses.asdict(result),
            "target_table": result.target_table,
            "column_names": (
                sorted({name for name, _ in result.columns}) if result.loaded else None
            ),
        }
        for result in results
    )
    return literal_table(spark, rows, OUTCOME_SCHEMA)


def build_audit_log(
    parsed_files: DataFrame, load_id: str, loaded_at: Column
) -> DataFrame:
    """Build one log row per account and file from the chunk holding its row count, including files with no records."""
    return parsed_files.filter("row_count IS NOT NULL").select(
        "account_code",
        "file_id",
        "file_name",
        format_string(RAW_TABLE, "account_code").alias("target_table"),
        "row_count",
        lit(load_id).alias("load_id"),
        loaded_at.alias("loaded_at"),
    )


def _parse_matched_files(files: AccountFiles, codes: Sequence[str]) -> DataFrame:
    """Parse the files that match any of ``codes`` into chunks, listing the matching codes in ``accounts``."""
    if isinstance(files, DropFolder):
        return files.csv_pieces(account_file_pattern(codes)).withColumn(
            "accounts", matching_account_codes(codes)
        )
    return parse_files(match_files_to_accounts(files, codes)).drop("content", "rows")


def _summarize_by_account(parsed_files: DataFrame) -> DataFrame:
    """Return each account's file count, row count, malformed flag and columns, ordered by earliest header position."""
    header_stats = parsed_files.groupBy("account_code", "header").agg(
        expr("count(row_count) AS files"),
        expr("sum(row_count) AS rows"),
        expr("bool_or(malformed) AS malformed"),
    )
    header_columns = header_stats.selectExpr(
        "*", "posexplode_outer(header) AS (position, name)"
    )
    occurrence = expr(
        "array_size(filter(slice(header, 1, position), earlier -> earlier = name))"
    )
    # Each header explodes to one row per column; sum file and row counts only on the first to avoid double counting.
    first_column_filter = "FILTER (WHERE coalesce(position, 0) = 0)"
    column_stats = header_columns.groupBy(
        "account_code", "name", occurrence.alias("occurrence")
    ).agg(
        expr("min(position) AS position"),
        expr(f"sum(files) {first_column_filter} AS files"),
        expr(f"sum(rows) {first_column_filter} AS rows"),
        expr("bool_or(malformed) AS malformed"),
    )
    column_struct = expr("if(name IS NULL, NULL, struct(position, name, occurrence))")
    return column_stats.groupBy("account_code").agg(
        F.sum("files"),
        F.sum("rows"),
        bool_or("malformed"),
        sort_array(collect_list(column_struct)),
    )


def _aligned(files: DataFrame, columns: Sequence[tuple[str, int]]) -> DataFrame:
    """Return the files' records as string columns, aligned by header name rather than position."""
    with_positions = files.select(
        "file_id",
        "records_before",
        header_positions(columns).alias("positions"),
        "records",
    )
    records = with_positions.selectExpr(
        "file_id",
        "records_before",
        "positions",
        "posexplode(records) AS (place, fields)",
    )
    lineage_columns = {
        FILE_ID_COLUMN: "string(file_id)",
        RECORD_NO_COLUMN: "string(records_before + place + 1)",
    }
    value_exprs = (
        f"nullif(get(fields, positions[{i}]), '')" for i in range(len(columns))
    )
    column_names = deduplicate_column_names(
        (name for name, _ in columns), reserved=[*lineage_columns, WRITE_COLUMN]
    )
    return records.selectExpr(*lineage_columns.values(), *value_exprs).toDF(
        *lineage_columns, *column_names
    )
