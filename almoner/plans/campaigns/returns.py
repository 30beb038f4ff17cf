"""Campaign performance based on directly tagged gifts. Unlike the mart's totals, these are additive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, year

from almoner.functions.giving import count_sum, money_sum, safe_divide, roi_percent
from almoner.operators.reshape import union_with_source, union_all
from almoner.plans.crm.gifts import daily_giving, won_gifts


def deduplicate_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign id, taking the maximum type, start date and cost across duplicates."""
    aggregations = (
        F.max(column).alias(column)
        for column in ("campaign_type", "start_date", "actual_cost")
    )
    return (
        campaigns.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(*aggregations)
    )


def response_funnel(
    campaigns: DataFrame, members: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Count each campaign's solicited contacts, responders, and responders who also donated to it."""
    events = union_all(
        members.selectExpr(
            "campaign_id", "contact_id", "true AS asked", "has_responded AS responded"
        ),
        won_gifts(opportunities).selectExpr(
            "campaign_id", "contact_id", "true AS gave"
        ),
    ).filter("campaign_id IS NOT NULL AND contact_id IS NOT NULL")
    stage_flags = (
        bool_or(stage).alias(stage) for stage in ("asked", "responded", "gave")
    )
    contact_stages = events.groupBy("campaign_id", "contact_id").agg(*stage_flags)
    counts = contact_stages.groupBy("campaign_id").agg(
        count_if("asked").alias("contacts_asked"),
        count_if("responded").alias("responders"),
        count_if(expr("responded AND gave")).alias("givers"),
    )
    funnel = (
        deduplicate_campaigns(campaigns)
        .select("campaign_id")
        .join(counts, "campaign_id", "left")
        .fillna(0)
    )
    return funnel.withColumns(
        {
            "response_rate": safe_divide("responders", "contacts_asked"),
            "giving_rate": safe_divide("givers", "responders"),
        }
    )


def roi_by_type(campaigns: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Compute cost, revenue and ROI by campaign type and start year, by type, and overall."""
    revenue = (
        won_gifts(opportunities)
        .groupBy("campaign_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    campaigns_with_revenue = deduplicate_campaigns(campaigns).join(
        revenue, "campaign_id", "left"
    )
    type_year_totals = campaigns_with_revenue.groupBy(
        "campaign_type", year("start_date").alias("start_year")
    ).agg(
        count("*").alias("campaigns"),
        F.sum("actual_cost").alias("cost"),
        F.sum("revenue").alias("revenue"),
    )
    aggregations = (
        count_sum("campaigns").alias("campaign_count"),
        money_sum("cost").alias("total_cost"),
        money_sum("revenue").alias("direct_revenue"),
    )
    grains = {
        "type_year": ["campaign_type", "start_year"],
        "type": ["campaign_type"],
        "all": [],
    }
    report = union_with_source(
        {
            grain: type_year_totals.groupBy(keys).agg(*aggregations)
            for grain, keys in grains.items()
        },
        "grain",
    )
    return report.withColumn(
        "roi_percent", roi_percent(col("direct_revenue"), col("total_cost"))
    )


def break_even_dates(campaigns: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Find the first date on which cumulative revenue covered cost, for each campaign with a positive cost."""
    campaigns_with_cost = deduplicate_campaigns(campaigns).filter("actual_cost > 0")
    daily_revenue = campaigns_with_cost.join(
        daily_giving(won_gifts(opportunities), "campaign_id"), "campaign_id", "left"
    )
    payback = daily_revenue.groupBy("campaign_id", "actual_cost", "start_date").agg(
        money_sum("day_amount").alias("direct_revenue"),
        F.min(expr("if(giving_to_date >= actual_cost, close_date, NULL)")).alias(
            "payback_date"
        ),
    )
    return payback.selectExpr(
        "campaign_id",
        "actual_cost AS campaign_cost",
        "direct_revenue",
        "payback_date",
        "datediff(payback_date, start_date) AS days_to_payback",
    )
