"""Tests for building, merging and delivering each organisation's golden JSON document."""

import json

import pytest

from almoner.expected import get_expected_sql
from almoner.plans.nonprofits import delivery, jobs, refresh
from almoner.plans.nonprofits.documents import FILINGS, GRANTS, golden_json
from almoner.session import session_settings
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.datasets import LARGE_INPUT_SETTINGS, raw_table
from tests.faults import failing, stopped_at


def make_sources(spark, filings, grants):
    return {
        FILINGS: raw_table(
            spark, FILINGS, "org_id filing_id tax_year revenue", filings
        ),
        GRANTS: raw_table(spark, GRANTS, "org_id grant_id funder_id amount", grants),
    }


@pytest.fixture
def sources(spark):
    filings = [
        ("A", 2, 2021, 0),
        ("A", 1, None, "10.5"),
        ("A", 1, None, "10.5"),
        (None, 3, 2020, 1),
    ]
    grants = [('é/"B"', "g", "A", 7), ('é/"B"', "g", None, None)]
    return make_sources(spark, filings, grants)


def test_documents_are_compact_sorted_json_lines(warehouse, sources):
    refresh.rebuild_documents(warehouse, sources)
    assert sorted(
        row.value for row in warehouse.read(refresh.EXPORT_TABLE).collect()
    ) == [
        '{"org_id":"A","filings":[{"filing_id":1,"tax_year":null,"revenue":10.50},'
        '{"filing_id":2,"tax_year":2021,"revenue":0.00}],"grants":[]}',
        '{"org_id":"é/\\"B\\"","filings":[],"grants":[{"grant_id":"g","funder_id":null,"amount":null},'
        '{"grant_id":"g","funder_id":"A","amount":7.00}]}',
    ]
    assert_rows_equal(
        warehouse.read("quarantine.org_filings").select("filing_id"), [(3,)]
    )


@pytest.mark.parametrize(
    "spoil", [failing, lambda df: df.limit(0)], ids=["failed", "empty"]
)
def test_failed_or_empty_source_logs_error_and_preserves_documents(
    warehouse, sources, spoil
):
    before = refresh.rebuild_documents(warehouse, sources)
    with pytest.raises(refresh.RefreshFailed, match=GRANTS):
        refresh.rebuild_documents(
            warehouse, {**sources, GRANTS: spoil(sources[GRANTS])}
        )
    assert_rows_equal(warehouse.read(refresh.DOCUMENTS_TABLE), before)
    assert_rows_equal(
        warehouse.read(refresh.ERRORS_TABLE).select("source_name"), [(GRANTS,)]
    )


def test_refresh_report_logs_error_for_source_without_usable_rows(spark, warehouse):
    sources = make_sources(spark, [(None, 3, 2020, 1)], [("A", "g", "B", 7)])
    report = refresh.source_refresh_report(warehouse, sources)
    assert_rows_equal(
        report.select("source_name", "usable_rows", "may_rebuild"),
        [(FILINGS, 0, False), (GRANTS, 1, False)],
    )
    assert_rows_equal(
        warehouse.read(refresh.ERRORS_TABLE).select("source_name"), [(FILINGS,)]
    )


def test_skewed_organisation_is_range_partitioned_and_yields_one_document(spark):
    grants = [("huge", f"g{i:04d}", "small", 1) for i in range(1999)]
    sources = make_sources(
        spark,
        [("small", 1, 2020, 1), ("huge", 2, 2020, 5), ("huge", 2, None, 5)],
        grants[::-1],
    )
    baseline = golden_json(sources).collect()
    with session_settings(
        spark,
        {
            **LARGE_INPUT_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        documents = golden_json(sources)
        assert "rangepartitioning" in get_physical_plan(documents)
        assert_rows_equal(documents, baseline)
    [large_document] = [
        json.loads(row.document) for row in baseline if row.org_id == "huge"
    ]
    assert [grant["grant_id"] for grant in large_document["grants"]] == [
        grant[1] for grant in grants
    ]
    profiles = delivery.org_profiles(documents.selectExpr("document AS value"))
    assert_rows_equal(
        profiles,
        [
            ("huge", 2, 2020, 5, 1999, 1, 1999, "small"),
            ("small", 1, 2020, 1, 0, 0, 0, None),
        ],
    )


def test_build_failure_logs_error_and_preserves_documents(
    warehouse, sources, monkeypatch
):
    before = refresh.rebuild_documents(warehouse, sources)
    monkeypatch.setattr(
        refresh, "golden_json", lambda source_dfs: failing(golden_json(source_dfs))
    )
    with pytest.raises(refresh.RefreshFailed):
        refresh.rebuild_documents(warehouse, sources)
    assert_rows_equal(warehouse.read(refresh.DOCUMENTS_TABLE), before)
    assert_rows_equal(
        warehouse.read(refresh.ERRORS_TABLE).select("source_name"),
        [(refresh.DOCUMENTS_TABLE,)],
    )


def test_merge_writes_only_changed_documents_and_is_idempotent(
    spark, warehouse, sources
):
    refresh.initialize_store(warehouse, sources)
    new_rows = make_sources(
        spark, [("A", 2, 2021, 0), ("A", 9, 2022, 4)], [("C", "h", "A", 1)]
    )
    changes = refresh.merge_refresh(warehouse, new_rows)
    assert_rows_equal(
        changes, [("A", "updated", 1, 0, 3, 0), ("C", "inserted", 0, 1, 0, 1)]
    )
    assert (
        spark.read.parquet(warehouse.folders(refresh.DOCUMENTS_TABLE)[-1]).count() == 2
    )
    merged = warehouse.read(refresh.DOCUMENTS_TABLE)
    assert refresh.merge_refresh(warehouse, new_rows).isEmpty()
    assert_rows_equal(warehouse.read(refresh.DOCUMENTS_TABLE), merged)


def test_interrupted_merge_matches_full_rebuild_after_retry(
    spark, warehouse, messy_dir
):
    with stopped_at(refresh.DOCUMENTS_TABLE, occurrence=2):
        jobs.golden_json_upsert(spark, messy_dir, warehouse)
    changes = jobs.golden_json_upsert(spark, messy_dir, warehouse)
    assert_matches_sql(changes, get_expected_sql(jobs.golden_json_upsert), messy_dir)
    documents = warehouse.read(refresh.DOCUMENTS_TABLE)
    assert_matches_sql(documents, get_expected_sql(jobs.golden_json_rebuild), messy_dir)


def test_each_rebuild_is_delivered_once(warehouse, sources):
    for _ in range(2):
        refresh.rebuild_documents(warehouse, sources)
        delivery.deliver_profiles(warehouse)
        delivery.deliver_profiles(warehouse)
    assert_rows_equal(
        warehouse.read(delivery.RECEIPTS_TABLE).drop("delivered_at"),
        [(1, 2, 2, 2), (2, 2, 2, 2)],
    )
