"""Campaign attribution models that avoid double-counting gifts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, last

from almoner.functions.giving import money_sum, safe_divide, zero_if_null
from almoner.operators.reshape import union_all
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.plans.crm.gifts import donor_gifts, donor_totals, responders, won_gifts

LOOKBACK_DAYS = 90


def first_gift_attribution(opportunities: DataFrame) -> DataFrame:
    """Aggregate donors and lifetime giving by first-gift campaign. A null campaign means unattributed."""
    # Struct fields compare in order with nulls first, so an IS NULL flag before each field sorts nulls last.
    first_gift = expr("""min(struct(close_date IS NULL, close_date,
                      opportunity_id IS NULL, opportunity_id,
                      campaign_id IS NULL, campaign_id))""")
    donors = (
        donor_gifts(opportunities)
        .groupBy("contact_id")
        .agg(
            first_gift.alias("first"),
            count("*").alias("gifts"),
            F.sum("amount").alias("amount"),
        )
    )
    attributed = donors.groupBy("first.campaign_id").agg(
        count("*").alias("new_donors"),
        count_if(col("gifts") > 1).alias("repeat_donors"),
        money_sum("amount").alias("lifetime_amount"),
    )
    return attributed.withColumn(
        "avg_lifetime_value", safe_divide("lifetime_amount", "new_donors")
    )


def last_touch_credit(
    members: DataFrame, opportunities: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate gifts by the campaign the donor last responded to in the lookback window (null if none).

    This is an as-of join. Responses and gifts are merged into one row per contact and day, and the latest
    response is forward-filled, which avoids a many-to-many join between responses and gifts.
    """
    join_keys = ["contact_id", "day"]
    gifts = won_gifts(opportunities).selectExpr(
        "contact_id", "close_date AS day", "campaign_id AS tagged_id", "amount"
    )
    responses = responders(members).filter("campaign_id IS NOT NULL")
    responses = responses.selectExpr(
        "contact_id", "first_responded_date AS day", "campaign_id"
    )
    contact_days = (
        union_all(responses, gifts.select(*join_keys))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.min("campaign_id").alias("campaign_id"))
    )
    running_window = (
        Window.partitionBy("contact_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    response = expr("if(campaign_id IS NULL, NULL, struct(day, campaign_id))")
    last_touches = (
        contact_days.withColumn(
            "touch", last(response, ignorenulls=True).over(running_window)
        )
        .filter(datediff("day", "touch.day") <= lookback_days)
        .select(*join_keys, "touch.campaign_id")
    )
    attributed = salted_join(gifts, last_touches, join_keys, "left")
    return attributed.groupBy("campaign_id").agg(
        count("*").alias("gift_count"),
        money_sum("amount").alias("attributed_amount"),
        count_if(expr("tagged_id = campaign_id")).alias("tagged_alike"),
    )


def shared_credit(members: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Split each responder's giving equally among the campaigns that they responded to.

    ``full_credit`` attributes all of a responder's giving to each of their campaigns, similar to the mart.
    Comparing it with ``shared_credit`` shows how much is also attributed to other campaigns.
    """
    responses = responders(members).select("campaign_id", "contact_id").dropna()
    distinct_responses = responses.distinct()
    responder_totals = (
        distinct_responses.groupBy("contact_id")
        .count()
        .join(donor_totals(opportunities), "contact_id", "left")
    )
    attributed = salted_join(
        distinct_responses,
        responder_totals,
        ["contact_id"],
        hot=find_hot_keys(responses, ["contact_id"]),
    )
    return attributed.groupBy("campaign_id").agg(
        count("*").alias("responders"),
        count_if(col("count") == 1).alias("sole_responders"),
        money_sum("donor_total").alias("full_credit"),
        zero_if_null(F.sum(safe_divide("donor_total", "count"))).alias("shared_credit"),
    )
