"""Tests for cross-session access to catalog tables and views, and for the mart refresh. All rows are synthetic."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import SparkSession

from almoner import Warehouse
from almoner.expected import get_expected_sql
from almoner.plans.clients import imports
from almoner.plans.clients.jobs import client_warehouse_export
from almoner.plans.crm.build import CAMPAIGN_MART
from almoner.plans.crm.jobs import crm_warehouse_build, mart_refresh
from almoner.plans.crm.refresh import CHANGES_TABLE, revenue_changes
from almoner.sources.catalog import TableNameConflict
from almoner.sources.scratch import create_scratch_schema
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.datasets import raw_table, table, write_tables
from tests.faults import INJECTED_FAILURE_MESSAGE, failing_write


@pytest.fixture
def published(spark, tmp_path):
    return Warehouse(
        spark,
        str(tmp_path / "kept [it's] 100%"),
        catalog=True,
        schema=create_scratch_schema(spark, "shop"),
    )


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, "`opt.in` int, code string", values)


def read_catalog_table(warehouse, name):
    return warehouse.spark.newSession().table(f"{warehouse.schema}.{name}")


def list_catalog_tables(warehouse):
    entries = warehouse.spark.newSession().catalog.listTables(warehouse.schema)
    return {entry.name: entry.tableType for entry in entries}


def test_replace_updates_statistics_and_allows_schema_and_partition_changes(
    spark, published, rows
):
    versions = [
        (rows((1, "a")), []),
        (rows((2, "b"), (3, "c")), []),
        (rows((4, "007"), (5, "a/b=c"), (6, None)), ["code"]),
        (rows(), ["code"]),
        (rows((7, "d")).drop("code"), []),
    ]
    for df, partition_by in versions:
        published.replace("stock", df, partition_by=partition_by)
        assert_rows_equal(read_catalog_table(published, "stock"), df)
        details = dict(
            row[:2]
            for row in spark.sql(
                f"DESCRIBE EXTENDED {published.entry('stock')}"
            ).collect()
        )
        assert details["Statistics"].endswith(
            f" {df.count()} rows"
        ) and list_catalog_tables(published) == {"stock": "EXTERNAL"}
    assert all(
        Path(urlsplit(folder).path, "_SUCCESS").exists()
        for folder in published.unused_folders("stock")
    )
    assert len(published.unused_folders("stock")) == 4


def test_reader_session_sees_new_version_after_replace(spark, published, rows):
    entry = Warehouse(
        spark.newSession(), published.root, schema=published.schema
    ).entry("stock")
    for value in (1, 2):
        published.replace("stock", rows((value, "a")))
        assert_rows_equal(entry.read(), [(value, "a")])


@pytest.mark.parametrize(
    "step", ["CREATE TABLE", "ANALYZE", "`stock` RENAME", "`stock`;"]
)
def test_swap_failure_at_any_step_keeps_previous_table(
    published, rows, monkeypatch, step
):
    published.replace("stock", rows((1, "a")), partition_by=["code"])
    original_sql = SparkSession.sql
    failed_statements = []

    def fail_once(session, statement):
        if step in f"{statement};" and not failed_statements:
            failed_statements.append(statement)
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return original_sql(session, statement)

    monkeypatch.setattr(SparkSession, "sql", fail_once)
    with pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        published.replace("stock", rows((2, "b")), partition_by=["code"])
    assert_rows_equal(read_catalog_table(published, "stock"), [(1, "a")])
    assert list(list_catalog_tables(published)) == ["stock"]


def test_replace_rejects_table_not_owned_by_warehouse(published, rows):
    rows((1, "theirs")).write.saveAsTable(f"{published.schema}.stock")
    with pytest.raises(TableNameConflict):
        published.replace("stock", rows((2, "ours")))
    assert_rows_equal(read_catalog_table(published, "stock"), [(1, "theirs")])


def test_client_export_is_in_catalog_and_supports_partition_pruning(
    spark, published, tiny_dir
):
    client_code = (
        client_warehouse_export(spark, tiny_dir, published).first().client_code
    )
    export_df = spark.newSession().table(imports.EXPORT_TABLE)
    assert_matches_sql(
        imports.select_export_fields(export_df),
        get_expected_sql(client_warehouse_export),
        tiny_dir,
    )
    assert spark.sql(f"SHOW PARTITIONS {imports.EXPORT_TABLE}").count() > 1
    assert "(1 paths)" in get_physical_plan(
        export_df.filter(export_df.client_code == client_code)
    )
    assert not spark.catalog.databaseExists("ingestion_work")


def test_new_session_refreshes_marts_from_catalog_views(spark, published, tmp_path):
    def write_crm_batch(contacts, gifts, campaigns, members):
        return write_tables(
            tmp_path,
            crm_contact=raw_table(spark, "crm_contact", "id", zip(contacts)),
            crm_opportunity=raw_table(
                spark, "crm_opportunity", "contactid amount iswon", gifts
            ),
            crm_campaign=raw_table(spark, "crm_campaign", "id", zip(campaigns)),
            crm_campaign_member=raw_table(
                spark,
                "crm_campaign_member",
                "campaignid contactid hasresponded",
                members,
            ),
        )

    gifts = [("ann", 10, True), ("bo", 5, True)]
    data_dir = write_crm_batch(
        ["ann", "bo"], gifts, ["spring", "autumn"], [("spring", "ann", True)]
    )
    crm_warehouse_build(spark, data_dir, published)
    assert (
        sorted(list_catalog_tables(published).values())
        == ["EXTERNAL"] * 2 + ["VIEW"] * 4
    )
    assert [
        len(read_catalog_table(published, mart).columns)
        for mart in ("contact", CAMPAIGN_MART)
    ] == [21, 15]

    new_session = spark.newSession()
    source = f"catalog:{published.schema}"
    assert mart_refresh(
        new_session, source, Warehouse(new_session, published.root)
    ).isEmpty()
    write_crm_batch(
        ["cy", None], [("ann", 7, True), ("bo", 9, False)], [], [("autumn", "bo", True)]
    )
    for failing_table in (CAMPAIGN_MART, CHANGES_TABLE):
        with failing_write(failing_table):
            mart_refresh(new_session, source, Warehouse(new_session, published.root))
        giving_df = read_catalog_table(published, "contact").select(
            "contact_id", "lifetime_giving_amount"
        )
        assert_rows_equal(giving_df, [("ann", 10), ("bo", 5)])
    assert_rows_equal(
        mart_refresh(new_session, source, Warehouse(new_session, published.root)),
        [
            ("contact", "ann", "changed", 10, 17),
            ("contact", "cy", "added", None, 0),
            (CAMPAIGN_MART, "spring", "changed", 10, 17),
            (CAMPAIGN_MART, "autumn", "added", None, 5),
        ],
    )
    assert read_catalog_table(published, "contact").count() == 4


def test_revenue_changes_compares_totals_per_id(spark):
    old_df = table(
        spark,
        "id string, amount int",
        [("same", 1), ("same", 2), ("gone", 4), ("blank", None), (None, 1)],
    )
    new_df = table(
        spark,
        "id string, amount int",
        [("same", 3), ("blank", 0), ("new", None), (None, 2)],
    )
    assert_rows_equal(
        revenue_changes(old_df, new_df, "id", "amount"),
        [("gone", "removed", 4, None), ("new", "added", None, 0)],
    )
    assert revenue_changes(new_df, new_df, "id", "amount").isEmpty()
