"""Campaign mart: donors acquired, revenue, estimated lifetime value (LTV) and return on investment (ROI).

Each responder's lifetime giving is attributed to the campaign once per responding membership, so
revenue is not additive across campaigns. Joining memberships to gifts directly would fan out per
contact, so both sides are pre-aggregated and the duplicate counts are applied as weights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from almoner.functions import giving
from almoner.operators.skew import (
    HotKeys,
    salted_sort,
    find_hot_keys,
    is_small,
    salted_join,
    sample_hot_keys,
)
from almoner.plans.crm.gifts import average_ltv, donor_gifts, donor_totals, responders
from almoner.sources.scratch import materialize

CAMPAIGN_ATTRIBUTES = (
    "campaign_name",
    "campaign_type",
    "campaign_status",
    "start_date",
    "end_date",
)


def attach_responder_giving(
    responses: DataFrame,
    opportunities: DataFrame,
    hot_keys: HotKeys | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add the contact's ``gift_count``, ``total_amount`` and ``direct_amount`` to each response.

    ``direct_amount`` includes only gifts tagged with the response's campaign. Responders with no gifts get zeros.
    Pass ``totals`` to reuse precomputed ``donor_totals`` for the same opportunities.
    """
    hot_keys = (
        find_hot_keys(responses, ["contact_id"]) if hot_keys is None else hot_keys
    )
    totals = donor_totals(opportunities) if totals is None else totals
    join_keys = ["campaign_id", "contact_id"]
    direct_totals = (
        donor_gifts(opportunities)
        .groupBy(*join_keys)
        .agg(F.sum("amount").alias("direct_amount"))
    )
    with_direct_totals = salted_join(
        responses, direct_totals, join_keys, "left", hot_keys
    )
    return salted_join(
        with_direct_totals, totals, ["contact_id"], "left", hot_keys
    ).select(
        *responses.columns,
        giving.zero_if_null("gift_count").alias("gift_count"),
        giving.to_money("donor_total").alias("total_amount"),
        giving.to_money("direct_amount").alias("direct_amount"),
    )


def donors_acquired() -> Column:
    """Return an aggregate that counts a campaign's deduplicated responders, including those with no gifts."""
    return count("contact_id").alias("donors_acquired")


def campaign_revenue() -> Column:
    """Return an aggregate that sums the lifetime giving of deduplicated responders, weighted by membership count."""
    return giving.money_sum(expr("total_amount * memberships")).alias("revenue")


def direct_campaign_revenue() -> Column:
    """Return an aggregate like ``campaign_revenue``, restricted to gifts tagged with the campaign."""
    return giving.money_sum(expr("direct_amount * memberships")).alias("direct_revenue")


def campaign_metrics(
    members: DataFrame, opportunities: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate donors and revenue per campaign ID with responders. See ``attach_responder_giving`` for ``totals``."""
    responses = (
        responders(members)
        .filter("campaign_id IS NOT NULL")
        .select("campaign_id", "contact_id")
    )
    hot_keys = None
    if not is_small(members):
        # Share one scan between the sample and the join. Hot keys take little space, so sample even a small copy.
        responses = materialize(responses)
        hot_keys = sample_hot_keys(responses, ["contact_id"])
    membership_counts = responses.groupBy("campaign_id", "contact_id").agg(
        count("*").alias("memberships")
    )
    attributed = attach_responder_giving(
        membership_counts, opportunities, hot_keys, totals
    )
    return attributed.groupBy("campaign_id").agg(
        donors_acquired(), campaign_revenue(), direct_campaign_revenue()
    )


def attach_average_ltv(metrics: DataFrame, ltv: DataFrame) -> DataFrame:
    """Add the global ``avg_lifetime_value`` to every row, using a scalar subquery to avoid a join."""
    return metrics.withColumn(
        "avg_lifetime_value", ltv.select("avg_lifetime_value").scalar()
    )


def campaign_performance(
    campaigns: DataFrame, members: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Build the campaign mart. Campaigns with no responders are excluded, regardless of cost.

    Duplicate campaign rows collapse into one row whose revenue is multiplied by the number of copies.
    """
    versions = campaigns.groupBy(
        "campaign_id", *CAMPAIGN_ATTRIBUTES, "actual_cost"
    ).count()
    totals = donor_totals(opportunities)
    if not is_small(opportunities):
        # Materialize, or Spark would aggregate twice: the join filters out null contact IDs and the average does not.
        totals = materialize(totals)
    metrics = attach_average_ltv(
        campaign_metrics(members, opportunities, totals),
        average_ltv(opportunities, totals),
    )
    joined = salted_join(
        versions,
        metrics,
        ["campaign_id"],
        hot=find_hot_keys(campaigns, ["campaign_id"]),
    )
    donor_count = col("donors_acquired")
    cost = col("actual_cost")
    avg_ltv = col("avg_lifetime_value")
    revenue = giving.to_money(expr("revenue * count"))
    return joined.select(
        "campaign_id",
        *CAMPAIGN_ATTRIBUTES,
        donor_count,
        revenue.alias("total_revenue_to_date"),
        giving.revenue_per_donor(revenue, donor_count).alias("avg_revenue_per_donor"),
        giving.to_money(expr("direct_revenue * count")).alias(
            "direct_campaign_revenue"
        ),
        giving.estimated_ltv(donor_count, avg_ltv).alias(
            "estimated_total_lifetime_value"
        ),
        cost.alias("campaign_cost"),
        giving.net_revenue(revenue, cost).alias("net_revenue_to_date"),
        giving.roi_percent(revenue, cost).alias("roi_percent"),
        giving.projected_roi_percent(donor_count, avg_ltv, cost).alias(
            "projected_roi_percent"
        ),
    )


def sort_campaigns(mart: DataFrame) -> DataFrame:
    """Sort campaigns by estimated lifetime value, descending."""
    return salted_sort(mart, desc("estimated_total_lifetime_value"), "campaign_id")


def campaign_responders(
    campaigns: DataFrame, members: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Return the mart's detail rows: each campaign row joined to its responding members and their giving."""
    columns = (
        "campaign_id",
        "campaign_member_id",
        "contact_id",
        "member_status",
        "first_responded_date",
    )
    responses = responders(members).filter("campaign_id IS NOT NULL").select(*columns)
    return salted_join(
        campaigns.select("campaign_id", "campaign_name"),
        attach_responder_giving(responses, opportunities),
        ["campaign_id"],
        hot_right=find_hot_keys(responses, ["campaign_id"]),
    )
