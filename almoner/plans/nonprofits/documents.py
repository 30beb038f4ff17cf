"""Build each organisation's golden document: a single JSON string containing its filings and received grants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from almoner.operators.reshape import union_all
from almoner.operators.skew import HotKeys, find_hot_keys

FILINGS = "org_filings"
GRANTS = "org_grants"
SOURCES = (FILINGS, GRANTS)

DOCUMENT_SCHEMA = (
    "org_id string, "
    "filings array<struct<filing_id bigint, tax_year int, revenue decimal(18,2)>>, "
    "grants array<struct<grant_id string, funder_id string, amount decimal(18,2)>>"
)

_LIST_ENTRY_COLUMNS = {"filings": "filing", "grants": "grant"}


def golden_json(
    sources: Mapping[str, DataFrame], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Nest the already deduplicated rows of both sources into one document per organisation, with sorted arrays.

    Entries for ``hot_keys`` are range-partitioned, then sorted and serialised in parallel. A document is a single
    value, so one task still concatenates the JSON fragments. Spark limits a single value to 2 GB.
    """
    entries = union_all(
        sources[FILINGS].selectExpr(
            "org_id", "struct(filing_id, tax_year, revenue) AS filing"
        ),
        sources[GRANTS].selectExpr(
            "org_id", "struct(grant_id, funder_id, amount) AS `grant`"
        ),
    )
    hot_keys = find_hot_organisations(sources) if hot_keys is None else hot_keys
    if hot_keys:
        aggregated = union_all(
            _aggregate_entries(entries.filter(~hot_keys.matches())),
            _aggregate_entries_by_range(entries.filter(hot_keys.matches())),
        )
    else:
        aggregated = _aggregate_entries(entries)
    array_fields = (
        concat(lit(f'"{name}":['), name, lit("]")) for name in _LIST_ENTRY_COLUMNS
    )
    json_body = concat_ws(",", _to_unwrapped_json(struct("org_id")), *array_fields)
    document = concat(lit("{"), json_body, lit("}"))
    return aggregated.select(
        "org_id", "filing_count", "grant_count", document.alias("document")
    )


def find_hot_organisations(sources: Mapping[str, DataFrame]) -> HotKeys:
    """Find skewed ``org_id`` keys with too many entries to sort in a single task."""
    return find_hot_keys(
        union_all(*(df.select("org_id") for df in sources.values())), ["org_id"]
    )


def _aggregate_entries(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Count each group's entries and serialise them as sorted JSON arrays without the enclosing brackets."""
    return entries.groupBy("org_id", *extra_keys).agg(
        *(
            count(entry).alias(f"{entry}_count")
            for entry in _LIST_ENTRY_COLUMNS.values()
        ),
        *(
            _to_unwrapped_json(sort_array(collect_list(entry))).alias(name)
            for name, entry in _LIST_ENTRY_COLUMNS.items()
        ),
    )


def _aggregate_entries_by_range(entries: DataFrame) -> DataFrame:
    def concat_fragments(name: str) -> Column:
        fragments = collect_list(when(col(name) != "", struct("range", name)))
        return array_join(sort_array(fragments)[name], ",").alias(name)

    partitioned = entries.repartitionByRange(*entries.columns).withColumn(
        "range", spark_partition_id()
    )
    counts = (
        F.sum(f"{entry}_count").alias(f"{entry}_count")
        for entry in _LIST_ENTRY_COLUMNS.values()
    )
    return (
        _aggregate_entries(partitioned, "range")
        .groupBy("org_id")
        .agg(*counts, *map(concat_fragments, _LIST_ENTRY_COLUMNS))
    )


def _to_unwrapped_json(value: Column) -> Column:
    serialized = array(to_json(value, {"ignoreNullFields": "false"}))
    return transform(
        serialized, lambda json_str: substring(json_str, lit(2), length(json_str) - 2)
    )[0]
