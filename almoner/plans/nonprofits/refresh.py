"""Refresh the filings and grants sources and keep the golden document store in sync with them."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from almoner.functions.clock import utc_now
from almoner.operators.incremental import filter_new_rows
from almoner.operators.reshape import union_with_source
from almoner.operators.skew import salted_join
from almoner.plans.nonprofits.documents import (
    FILINGS,
    GRANTS,
    SOURCES,
    golden_json,
    find_hot_organisations,
)
from almoner.session import STEP_FAILURES, run_concurrently
from almoner.sources.scratch import materialize, working_copies
from almoner.sources.tables import literal_table
from almoner.sources.warehouse import TableVersion, Warehouse

DOCUMENTS_TABLE = "golden.documents"
EXPORT_TABLE = "golden.json_lines"
CHANGES_TABLE = "golden.changes"
ERRORS_TABLE = "golden.refresh_errors"
DOCUMENT_KEY = ("org_id",)

NO_VALID_ROWS_MESSAGE = "The source has no row with an organisation."


class RefreshFailed(RuntimeError):
    """A source failed or came back empty, or a document could not be built, so the previous documents were kept."""


def rebuild_documents(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Refresh both sources and, if both succeed, replace the documents and their JSON Lines export."""

    def refresh_source(name: str) -> TableVersion | str:
        try:
            warehouse.replace(
                f"quarantine.{name}", sources[name].filter("org_id IS NULL")
            )
            staged_version = _stage_source(warehouse, name, sources[name])
            return (
                NO_VALID_ROWS_MESSAGE
                if warehouse.read_version(staged_version).isEmpty()
                else staged_version
            )
        except STEP_FAILURES as exc:
            return str(exc)

    results = _for_each_source(warehouse, refresh_source)
    errors = {
        name: result for name, result in results.items() if isinstance(result, str)
    }
    if errors:
        _record_errors(warehouse, errors)
        raise RefreshFailed(
            " ".join(f"{name}: {error}" for name, error in errors.items())
        )
    try:
        documents = _replace_documents(warehouse, results)
    except STEP_FAILURES as exc:
        _record_errors(warehouse, {DOCUMENTS_TABLE: str(exc)})
        raise RefreshFailed(f"{DOCUMENTS_TABLE}: {exc}") from exc
    warehouse.replace(
        EXPORT_TABLE, documents.selectExpr("document AS value"), file_format="text"
    )
    return documents


def store_exists(warehouse: Warehouse) -> bool:
    """Return whether the documents table and both source tables exist."""
    return all(map(warehouse.exists, (DOCUMENTS_TABLE, *map(_source_table, SOURCES))))


def initialize_store(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> None:
    """Run the initial load, allowing empty sources, so that ``merge_refresh`` can update the store incrementally."""
    staged_versions = _for_each_source(
        warehouse, lambda name: _stage_source(warehouse, name, sources[name])
    )
    _replace_documents(warehouse, staged_versions)


@working_copies()
def merge_refresh(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Append new source rows, upsert the affected organisations' documents, and return the changes.

    The refresh is idempotent: every write uses the refresh number as its batch ID, and the change log is written
    last. An interrupted refresh resumes under the same number, and rerunning a completed one finds no new rows.
    """
    refresh_no = (warehouse.last_batch(CHANGES_TABLE) or 0) + 1
    is_current_refresh = col("refresh_no") == refresh_no

    def append_new_rows(name: str) -> DataFrame:
        table = _source_table(name)
        new_rows = filter_new_rows(
            _clean_source_rows(sources[name]),
            warehouse.read(table),
            sources[name].columns,
        )
        warehouse.append(
            table, new_rows.withColumn("refresh_no", lit(refresh_no)), refresh_no
        )
        return warehouse.read(table)

    stored_sources = _for_each_source(warehouse, append_new_rows)
    new_row_keys = {
        name: df.filter(is_current_refresh).select("org_id")
        for name, df in stored_sources.items()
    }
    affected_orgs = materialize(
        union_with_source(new_row_keys, "source")
        .groupBy("org_id")
        .agg(
            count_if(col("source") == FILINGS).alias("new_filings"),
            count_if(col("source") == GRANTS).alias("new_grants"),
        )
    )
    hot_keys = find_hot_organisations(stored_sources)
    affected_rows = {
        name: salted_join(df, affected_orgs, ["org_id"], "semi", hot_keys)
        for name, df in stored_sources.items()
    }
    warehouse.upsert(
        DOCUMENTS_TABLE, golden_json(affected_rows, hot_keys), DOCUMENT_KEY, refresh_no
    )

    org_counts = affected_orgs.join(
        warehouse.read(DOCUMENTS_TABLE, keys=affected_orgs).drop("document"), "org_id"
    )
    change_kind = "if(filing_count + grant_count = new_filings + new_grants, 'inserted', 'updated') AS change_kind"
    changes = org_counts.selectExpr(
        "org_id", change_kind, *org_counts.columns[1:], f"{refresh_no} AS refresh_no"
    )
    warehouse.append(CHANGES_TABLE, changes, refresh_no)
    return warehouse.read(CHANGES_TABLE).filter(is_current_refresh).drop("refresh_no")


def source_refresh_report(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Report row counts per source and whether a rebuild can run. Record an error for sources with no valid rows."""
    row_counts = {
        name: df.groupBy(df.columns).count().select("org_id", "count")
        for name, df in sources.items()
    }
    org_counts = (
        union_with_source(row_counts, "source_name")
        .groupBy("org_id", "source_name")
        .agg(F.sum("count").alias("rows"), count("*").alias("distinct_rows"))
        .withColumn("sources", count("*").over(Window.partitionBy("org_id")))
    )
    source_counts = org_counts.groupBy("source_name").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(rows - distinct_rows) AS copy_rows"),
        expr("sum(if(org_id IS NULL, distinct_rows, 0)) AS null_key_rows"),
        expr("sum(if(org_id IS NULL, 0, distinct_rows)) AS usable_rows"),
        expr("count(org_id) AS org_count"),
        expr("count_if(org_id IS NOT NULL AND sources = 1) AS orgs_only_here"),
    )
    report = {
        name: {"source_name": name, **dict.fromkeys(source_counts.columns[1:], 0)}
        for name in sources
    }
    report.update({row.source_name: row.asDict() for row in source_counts.collect()})
    errors = {
        name: NO_VALID_ROWS_MESSAGE
        for name, row in report.items()
        if not row["usable_rows"]
    }
    if errors:
        _record_errors(warehouse, errors)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in source_counts.dtypes)
    return literal_table(warehouse.spark, report.values(), schema).withColumn(
        "may_rebuild", lit(not errors)
    )


def _for_each_source(warehouse: Warehouse, step: Callable) -> dict:
    return dict(
        zip(
            SOURCES,
            run_concurrently(
                warehouse.spark, *(partial(step, name) for name in SOURCES)
            ),
        )
    )


def _source_table(name: str) -> str:
    return f"golden.{name}"


def _clean_source_rows(df: DataFrame) -> DataFrame:
    return df.filter("org_id IS NOT NULL").distinct()


def _stage_source(warehouse: Warehouse, name: str, df: DataFrame) -> TableVersion:
    return warehouse.stage(
        _source_table(name), _clean_source_rows(df).withColumn("refresh_no", lit(0))
    )


def _replace_documents(
    warehouse: Warehouse, staged_versions: Mapping[str, TableVersion]
) -> DataFrame:
    """Build the documents from the staged sources, and publish both only after the build succeeds."""
    sources = {
        name: warehouse.read_version(version).drop("refresh_no")
        for name, version in staged_versions.items()
    }
    documents_version = warehouse.stage(
        DOCUMENTS_TABLE, golden_json(sources), key=DOCUMENT_KEY
    )
    for version in (documents_version, *staged_versions.values()):
        warehouse.publish(version)
    return warehouse.read_version(documents_version)


def _record_errors(warehouse: Warehouse, errors: Mapping[str, str]) -> None:
    rows = ({"source_name": name, "error": error} for name, error in errors.items())
    errors_df = literal_table(warehouse.spark, rows, "source_name string, error string")
    warehouse.append(ERRORS_TABLE, errors_df.withColumn("recorded_at", utc_now()))
