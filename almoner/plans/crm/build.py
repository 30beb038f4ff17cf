"""Build and publish the six models of the fundraising warehouse."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from almoner.functions.giving import count_sum
from almoner.operators.quality import check_keys, classify_rows
from almoner.operators.reshape import union_all
from almoner.plans.crm import staging
from almoner.plans.crm.campaign_mart import campaign_performance
from almoner.plans.crm.donor_mart import build_contact_mart
from almoner.session import run_concurrently
from almoner.sources.scratch import working_copies
from almoner.sources.tables import materialize_view
from almoner.sources.warehouse import TableVersion, Warehouse

DONOR_MART = "contact"
CAMPAIGN_MART = "campaign_performance"

STAGING_VIEWS = {
    "crm_contact": ("stg_contacts", staging.stage_contacts),
    "crm_opportunity": ("stg_opportunities", staging.stage_opportunities),
    "crm_campaign": ("stg_campaigns", staging.stage_campaigns),
    "crm_campaign_member": ("stg_campaign_members", staging.stage_campaign_members),
}

# Each model's primary key gets a uniqueness test and a not-null test.
MODEL_KEYS = {
    "stg_contacts": "contact_id",
    "stg_opportunities": "opportunity_id",
    "stg_campaigns": "campaign_id",
    "stg_campaign_members": "campaign_member_id",
    DONOR_MART: "contact_id",
    CAMPAIGN_MART: "campaign_id",
}

ROW_CLASSES = ("null_key", "conflict", "copy", "clean")
MART_BY_TABLE = {"crm_contact": DONOR_MART, "crm_campaign": CAMPAIGN_MART}


class KeyTestFailure(RuntimeError):
    """Raised when a failed key test prevents the staged marts from being published."""


def build_warehouse(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], as_of: date | None
) -> DataFrame:
    """Publish the staging views and both marts, and return the results of the twelve key tests.

    Test failures do not block publishing. Use ``publish_if_valid`` to enforce the tests.
    """
    views = _publish_views(raw_tables)
    marts = stage_marts(warehouse, views, as_of)
    for mart in marts:
        warehouse.publish(mart)
    return _run_key_tests(warehouse, views, marts)


def rebuild_marts(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], as_of: date | None
) -> None:
    """Stage both marts, then publish them without running key tests."""
    for mart in stage_marts(warehouse, _publish_views(raw_tables), as_of):
        warehouse.publish(mart)


def publish_if_valid(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], as_of: date | None
) -> None:
    """Build both marts and publish them if all twelve key tests pass; otherwise keep the previous versions."""
    views = _publish_views(raw_tables)
    marts = stage_marts(warehouse, views, as_of)
    failed_tests = (
        _run_key_tests(warehouse, views, marts).filter("NOT passed").collect()
    )
    if failed_tests:
        raise KeyTestFailure(
            ", ".join(
                f"{test.model} {test.test_name}: {test.failures}"
                for test in failed_tests
            )
        )
    for mart in marts:
        warehouse.publish(mart)


def stage_marts(
    warehouse: Warehouse, views: Mapping[str, DataFrame], as_of: date | None
) -> list[TableVersion]:
    """Write unpublished versions of both marts from the staging views, so a failure does not affect readers."""
    contacts = views["stg_contacts"]
    opportunities = views["stg_opportunities"]
    campaigns = views["stg_campaigns"]
    members = views["stg_campaign_members"]
    with working_copies():
        return run_concurrently(
            warehouse.spark,
            lambda: warehouse.stage(
                DONOR_MART, build_contact_mart(contacts, opportunities, as_of)
            ),
            lambda: warehouse.stage(
                CAMPAIGN_MART, campaign_performance(campaigns, members, opportunities)
            ),
        )


def quarantine(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each raw table partitioned by ``row_class``, and return its clean rows.

    In ``screened.<table>``, the ``row_class=clean`` partition holds the clean rows and the other partitions
    hold the quarantined rows. Both come from a single write, so they are always consistent.
    """

    def quarantine_table(table: str) -> DataFrame:
        classified = classify_rows(raw_tables[table], "id")
        stored = warehouse.replace(
            f"screened.{table}", classified, partition_by=["row_class"]
        )
        return stored.filter("row_class = 'clean'").drop("row_class", "copies")

    return dict(
        zip(
            raw_tables,
            run_concurrently(
                warehouse.spark,
                *(partial(quarantine_table, table) for table in raw_tables),
            ),
        )
    )


def read_quarantined_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Return a raw table's quarantined rows, each with its ``row_class`` and number of ``copies``."""
    return warehouse.read(f"screened.{table}").filter("row_class <> 'clean'")


def quarantine_report(warehouse: Warehouse) -> DataFrame:
    """Report each raw table's row counts by class and its downstream mart's row count, using the stored tables."""
    class_counts = [
        count_sum(expr(f"if(row_class = '{row_class}', copies, 0)")).alias(
            f"{row_class}_rows"
        )
        for row_class in ROW_CLASSES
    ]
    reports = []
    for table in STAGING_VIEWS:
        counts = warehouse.read(f"screened.{table}").agg(
            count_sum("copies").alias("input_rows"), *class_counts
        )
        mart_rows = lit(None).cast("bigint")
        if table in MART_BY_TABLE:
            mart_rows = warehouse.read(MART_BY_TABLE[table]).groupBy().count().scalar()
        reports.append(
            counts.select(
                lit(table).alias("table_name"), "*", mart_rows.alias("mart_rows")
            )
        )
    return union_all(*reports)


def _publish_views(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        view: materialize_view(stage_fn(raw_tables[table]), view)
        for table, (view, stage_fn) in STAGING_VIEWS.items()
    }


def _run_key_tests(
    warehouse: Warehouse, views: Mapping[str, DataFrame], marts: list[TableVersion]
) -> DataFrame:
    models = {**views, **{mart.table: warehouse.read_version(mart) for mart in marts}}
    return check_keys(
        {model: (models[model], key) for model, key in MODEL_KEYS.items()}
    )
