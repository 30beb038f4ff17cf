"""Job entry points for the donor reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.clock import REPORTING_DATE
from almoner.plans.crm.staging import StagedCrm
from almoner.plans.donors import (
    forecasts,
    retention,
    running_metrics,
    segments,
    standing,
    timelines,
)
from almoner.sources.warehouse import Warehouse


def giving_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contact counts and giving by tier and frequency category, with subtotals for both dimensions."""
    crm = StagedCrm(spark, data_dir)
    return standing.tier_summary(crm.contacts, crm.opportunities)


def donor_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score every donor from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return standing.rfm_scores(StagedCrm(spark, data_dir).opportunities, as_of)


def top_donors_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten donors in each state by lifetime giving."""
    crm = StagedCrm(spark, data_dir)
    return standing.top_by_state(crm.contacts, crm.opportunities)


def approx_giving_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of gift amounts for each year."""
    return standing.gift_size_quantiles(StagedCrm(spark, data_dir).opportunities)


def donor_retention_by_year(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count new, retained, reactivated and lost donors in each year."""
    return retention.retention_by_year(StagedCrm(spark, data_dir).opportunities, as_of)


def donor_cohort_value(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute cumulative lifetime value for each annual acquisition cohort."""
    return retention.cohort_value(StagedCrm(spark, data_dir).opportunities, as_of)


def lapsed_donor_list(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List past donors with no gift this year, and count the campaigns that solicited them since their last gift."""
    crm = StagedCrm(spark, data_dir)
    return retention.lapsed_donors(crm.contacts, crm.opportunities, crm.members, as_of)


def monthly_giving_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gifts, donors and revenue by month and gift type."""
    return timelines.monthly_trend(StagedCrm(spark, data_dir).opportunities)


def recurring_giving_streaks(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find each donor's giving streaks of three or more consecutive months."""
    return timelines.giving_streaks(StagedCrm(spark, data_dir).opportunities, as_of)


def donor_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each donor's giving tier."""
    return timelines.tier_history(StagedCrm(spark, data_dir).opportunities)


def donor_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
    batches: int = 3,
) -> DataFrame:
    """Incrementally upsert the donor metrics. The initial load covers gifts created before the ``as_of`` year."""
    warehouse = warehouse or Warehouse.scratch(spark)
    running_metrics.catch_up(warehouse, data_dir, datetime(as_of.year, 1, 1), batches)
    return running_metrics.read_current_metrics(warehouse)


def donor_lapse_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Train a model to predict which of last year's donors will lapse this year."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return forecasts.score_lapse_risk(
        warehouse, StagedCrm(spark, data_dir).opportunities, as_of.year
    )


def donor_value_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Forecast each donor's giving this year from their giving in prior years."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return forecasts.forecast_donor_value(
        warehouse, StagedCrm(spark, data_dir).opportunities, as_of.year
    )


def donor_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Cluster donors into five segments by recency, frequency and monetary value."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return segments.segment_donors(
        warehouse, StagedCrm(spark, data_dir).opportunities, as_of
    )
