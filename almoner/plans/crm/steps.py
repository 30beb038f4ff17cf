"""Entry points for individual steps of the fundraising warehouse, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators import quality
from almoner.plans.crm import campaign_mart, donor_mart, gifts
from almoner.plans.crm.staging import StagedCrm
from almoner.sources.schemas import CRM_TABLES
from almoner.sources.tables import source_scan


def stage_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts with their staged column names."""
    return StagedCrm(spark, data_dir).contacts


def stage_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities with their staged column names."""
    return StagedCrm(spark, data_dir).opportunities


def stage_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns with their staged column names."""
    return StagedCrm(spark, data_dir).campaigns


def stage_campaign_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign members with their staged column names."""
    return StagedCrm(spark, data_dir).members


def won_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the opportunities that count as gifts."""
    return gifts.won_gifts(StagedCrm(spark, data_dir).opportunities)


def responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the memberships that count as responses."""
    return gifts.responders(StagedCrm(spark, data_dir).members)


def donor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the per-contact totals used to compute average lifetime value."""
    return gifts.donor_totals(StagedCrm(spark, data_dir).opportunities)


def giving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime metrics for every donor, including those with no matching contact record."""
    return donor_mart.giving_metrics(StagedCrm(spark, data_dir).opportunities)


def campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute donors and revenue per campaign ID with responders, including IDs with no matching campaign record."""
    crm = StagedCrm(spark, data_dir)
    return campaign_mart.campaign_metrics(crm.members, crm.opportunities)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the primary keys of the four raw tables without building any models."""
    return quality.check_keys(
        {table: (source_scan(spark, data_dir, table), "id") for table in CRM_TABLES}
    )


def check_unique(
    spark: SparkSession, data_dir: str, table: str = "crm_opportunity", key: str = "id"
) -> DataFrame:
    """List the duplicate values in a column of a raw table."""
    return quality.check_unique(source_scan(spark, data_dir, table), key)


def check_not_null(
    spark: SparkSession, data_dir: str, table: str = "crm_opportunity", key: str = "id"
) -> DataFrame:
    """List the rows of a raw table where the given column is null."""
    return quality.check_not_null(source_scan(spark, data_dir, table), key)
