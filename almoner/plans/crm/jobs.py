"""Job entry points for the fundraising warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.clock import REPORTING_DATE
from almoner.operators.quality import find_key_violations, check_foreign_key
from almoner.operators.reshape import union_with_source
from almoner.plans.crm import build, campaign_mart, gifts, refresh, value_checks
from almoner.plans.crm.catalog import register_crm_folder
from almoner.plans.crm.csv_load import load_crm_exports
from almoner.plans.crm.donor_mart import (
    build_contact_mart,
    contact_opportunities,
    sort_contacts,
)
from almoner.plans.crm.reconciliation import reconcile_schema
from almoner.plans.crm.staging import StagedCrm
from almoner.sources.schemas import CRM_TABLES
from almoner.sources.scratch import working_copies
from almoner.sources.tables import CATALOG_PREFIX, source_scan
from almoner.sources.warehouse import Warehouse

# Foreign key columns present in both opportunities and memberships, mapped to the tables they reference.
FOREIGN_KEYS = {"contactid": "crm_contact", "campaignid": "crm_campaign"}


def crm_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
    schema: str | None = None,
) -> DataFrame:
    """Build the four staging views and both marts, and return the results of their twelve key checks.

    With a catalog schema or a catalog-backed warehouse, the views and marts persist across sessions.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if schema or warehouse.catalog:
        warehouse = warehouse.in_catalog(schema)
        refresh.publish_staging_views(warehouse, data_dir)
    return build.build_warehouse(warehouse, _read_raw_tables(spark, data_dir), as_of)


def mart_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Rebuild both marts from the staging views in ``catalog:SCHEMA`` and list the records whose revenue changed."""
    if not data_dir.startswith(CATALOG_PREFIX):
        raise ValueError(
            f"Name the schema of the staging views as {CATALOG_PREFIX}SCHEMA."
        )
    return refresh.refresh_marts(
        warehouse or Warehouse.scratch(spark),
        data_dir.removeprefix(CATALOG_PREFIX),
        as_of,
    )


def crm_quarantine_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Quarantine rows with invalid keys, publish the marts if all key checks pass, and report row counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    valid_tables = build.quarantine(warehouse, _read_raw_tables(spark, data_dir))
    build.publish_if_valid(warehouse, valid_tables, as_of)
    return build.quarantine_report(warehouse)


def donor_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Rebuild the donor mart (lifetime giving, tier and frequency) and return it by descending lifetime giving."""
    warehouse = warehouse or Warehouse.scratch(spark)
    crm = StagedCrm(spark, data_dir)
    mart = build_contact_mart(crm.contacts, crm.opportunities, as_of)
    return sort_contacts(warehouse.replace(build.DONOR_MART, mart))


def campaign_performance_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the campaign mart (donors, revenue and ROI) and return it by descending estimated lifetime value."""
    warehouse = warehouse or Warehouse.scratch(spark)
    crm = StagedCrm(spark, data_dir)
    with working_copies():
        mart = campaign_mart.campaign_performance(
            crm.campaigns, crm.members, crm.opportunities
        )
        return campaign_mart.sort_campaigns(
            warehouse.replace(build.CAMPAIGN_MART, mart)
        )


def catalog_mart_reconciliation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Rebuild both marts from a catalog schema and reconcile them, reporting missed and overcounted gifts.

    The schema must contain ``contact``, ``opportunity``, ``campaign`` and ``campaign_member``. If ``data_dir`` is a
    folder instead of ``catalog:SCHEMA``, its tables are first registered under those names.
    """
    in_catalog = data_dir.startswith(CATALOG_PREFIX)
    schema = (
        data_dir.removeprefix(CATALOG_PREFIX)
        if in_catalog
        else register_crm_folder(spark, data_dir)
    )
    return reconcile_schema(warehouse or Warehouse.scratch(spark), schema, as_of)


def crm_export_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load CRM CSV exports (one subfolder per table) into typed raw tables and profile the loaded columns."""
    folders = {table: f"{data_dir}/{table}" for table in CRM_TABLES}
    return load_crm_exports(warehouse or Warehouse.scratch(spark), folders)


def contact_gift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every contact's opportunities, won or not, with a running total of their giving."""
    crm = StagedCrm(spark, data_dir)
    return contact_opportunities(crm.contacts, crm.opportunities)


def campaign_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each campaign's responding members and the giving attributed through them."""
    crm = StagedCrm(spark, data_dir)
    return campaign_mart.campaign_responders(
        crm.campaigns, crm.members, crm.opportunities
    )


def average_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average donor lifetime value, both including and excluding gifts with a null contact ID."""
    return gifts.average_ltv(StagedCrm(spark, data_dir).opportunities)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate and null IDs that fail the key checks."""
    tables = _read_raw_tables(spark, data_dir)
    return union_with_source(
        {table: find_key_violations(df, "id") for table, df in tables.items()},
        "table_name",
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contact and campaign IDs that are referenced by opportunities or memberships but do not exist."""
    tables = _read_raw_tables(spark, data_dir)

    def find_orphans(df: DataFrame) -> DataFrame:
        checks = {
            key: check_foreign_key(df, key, tables[parent], "id")
            for key, parent in FOREIGN_KEYS.items()
        }
        return union_with_source(checks, "column_name")

    child_tables = ("crm_opportunity", "crm_campaign_member")
    return union_with_source(
        {table: find_orphans(tables[table]) for table in child_tables}, "table_name"
    )


def crm_value_checks(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count the opportunities, campaigns and memberships with implausible or inconsistent values."""
    crm = StagedCrm(spark, data_dir)
    return value_checks.count_rule_violations(
        crm.opportunities, crm.campaigns, crm.members, as_of
    )


def duplicate_gift_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate gifts, whether or not they share an ID."""
    return value_checks.find_duplicate_gifts(StagedCrm(spark, data_dir).opportunities)


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {table: source_scan(spark, data_dir, table) for table in CRM_TABLES}
