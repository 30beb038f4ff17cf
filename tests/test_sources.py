"""Tests for jobs reading catalog tables, CSV exports and JSON feeds with duplicate keys. All input is synthetic."""

import pytest

from almoner import Warehouse
from almoner.expected import get_expected_sql
from almoner.plans.crm.jobs import crm_warehouse_build, donor_mart
from almoner.plans.donors.jobs import donor_metrics_upsert
from almoner.plans.skills.jobs import skills_dashboard_refresh
from almoner.plans.stations import feeds, importing
from almoner.plans.stations.jobs import station_feed_health, station_feed_import
from almoner.sources.schemas import CRM_TABLES
from almoner.sources.tables import source_scan
from almoner.streaming.jobs import stream_station_availability, stream_station_latest
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.datasets import raw_table, write_tables

DUPLICATE_KEYS_JSON = """{"last_updated": 100, "ttl": 1, "ttl": 2, "data": {"stations": [
    {"station_id": "s", "last_reported": 90, "num_bikes_available": 1, "num_bikes_available": 4}]}}"""


def test_warehouse_build_and_upsert_read_catalog_tables(spark, warehouse, tiny_dir):
    spark.sql("CREATE DATABASE crm_source")
    for name in CRM_TABLES:
        df = source_scan(spark, tiny_dir, name)
        df.selectExpr(
            "0 AS extra", *map(str.upper, reversed(df.columns))
        ).write.saveAsTable(f"crm_source.{name}")
    for job in (crm_warehouse_build, donor_metrics_upsert):
        assert_matches_sql(
            job(spark, "catalog:crm_source", warehouse), get_expected_sql(job), tiny_dir
        )
    assert_matches_sql(
        warehouse.read("contact"), get_expected_sql(donor_mart), tiny_dir
    )


def test_dashboard_refresh_reads_csv_exports(spark, tmp_path):
    (tmp_path / "skill_proficiency.csv").write_text(
        'Skill,B. Lee,"Ash, Cy"\nSQL,2,4\nR,,1\n'
    )
    (tmp_path / "skill_interest.csv").write_text(
        'Skill,"Ash, Cy",B. Lee\nR,1,1\nMaps,0,1\n'
    )
    dashboard_df = skills_dashboard_refresh(spark, str(tmp_path))
    assert_rows_equal(
        dashboard_df,
        [
            ("SQL", 6, 0, 2, 2, 1, 1),
            ("R", 1, 2, 1, 0, 0, 0),
            ("Maps", 0, 1, 0, 0, 0, 0),
        ],
    )


@pytest.fixture
def feed(spark):
    rows = [
        (1, "north", feeds.STATUS, "2024-12-02T00:00:00", DUPLICATE_KEYS_JSON),
        (2, "north", feeds.STATUS, None, "{"),
    ]
    return raw_table(
        spark, "station_feed", "fetch_id area object_name fetched_at body", rows
    )


@pytest.mark.parametrize(
    ("job", "measure", "expected"),
    [
        (station_feed_import, "num_bikes_available", 4),
        (station_feed_health, "element_count", 1),
        (stream_station_latest, "num_bikes_available", 4),
        (stream_station_availability, "avg_bikes", 4.0),
    ],
)
def test_duplicate_json_keys_are_parsed_regardless_of_session_config(
    spark, tmp_path, feed, job, measure, expected
):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert_rows_equal(
        job(session, write_tables(tmp_path, station_feed=feed)).groupBy().sum(measure),
        [(expected,)],
    )


def test_feed_import_parses_once_and_quarantines_malformed_documents(
    warehouse, feed, monkeypatch
):
    plans, original_stage = [], Warehouse.stage

    def stage_spy(self, name, df):
        plans.append(get_physical_plan(df))
        return original_stage(self, name, df)

    monkeypatch.setattr(Warehouse, "stage", stage_spy)
    importing.feed_import(warehouse, feed)
    assert len(plans) == 3 and "parseJson(" not in "".join(plans)
    assert (
        get_physical_plan(
            feeds.parse_elements(feed, list(feeds.ELEMENT_SCHEMAS))
        ).count("parseJson(")
        == 1
    )
    assert_rows_equal(
        warehouse.read(importing.QUARANTINE_TABLE), feed.filter("fetch_id = 2")
    )
