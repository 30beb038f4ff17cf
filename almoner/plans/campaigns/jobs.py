"""Entry points for the campaign reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.clock import REPORTING_DATE
from almoner.plans.campaigns import attribution, audiences, response_model, returns
from almoner.plans.crm.staging import StagedCrm
from almoner.sources.warehouse import Warehouse


def campaign_response_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each campaign's conversion funnel from solicited contacts to responders to donors."""
    crm = StagedCrm(spark, data_dir)
    return returns.response_funnel(crm.campaigns, crm.members, crm.opportunities)


def campaign_type_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and tagged revenue across campaign types and start years, with subtotals."""
    crm = StagedCrm(spark, data_dir)
    return returns.roi_by_type(crm.campaigns, crm.opportunities)


def campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first date on which each campaign's direct revenue covered its cost."""
    crm = StagedCrm(spark, data_dir)
    return returns.break_even_dates(crm.campaigns, crm.opportunities)


def first_gift_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each donor and their lifetime giving to the campaign of their first gift."""
    return attribution.first_gift_attribution(StagedCrm(spark, data_dir).opportunities)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each gift to the campaign its donor last responded to in the preceding 90 days."""
    crm = StagedCrm(spark, data_dir)
    return attribution.last_touch_credit(crm.members, crm.opportunities)


def shared_credit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each responder's giving equally among the campaigns that they responded to."""
    crm = StagedCrm(spark, data_dir)
    return attribution.shared_credit(crm.members, crm.opportunities)


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of campaigns that share responders."""
    return audiences.audience_overlap(StagedCrm(spark, data_dir).members)


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a sketch of the solicited contacts per campaign and year, and estimate reach from the sketches."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches = audiences.build_reach_sketches(StagedCrm(spark, data_dir).members)
    return audiences.estimate_reach(
        warehouse.replace("campaign_reach_summaries", sketches)
    )


def campaign_response_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Train the response model on prior years and score solicitations from the ``as_of`` year onward."""
    warehouse = warehouse or Warehouse.scratch(spark)
    crm = StagedCrm(spark, data_dir)
    return response_model.score_solicitations(
        warehouse, crm.campaigns, crm.members, crm.opportunities, as_of.year
    )
