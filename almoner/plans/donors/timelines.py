"""Giving over time: monthly trends, giving streaks and tier history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, least, row_number

from almoner.functions.clock import day, month_index, month_start
from almoner.functions.giving import giving_tier, to_money, money_sum
from almoner.plans.crm.gifts import daily_giving, donor_gifts, gifts_to_date, won_gifts

MONTHS_PER_YEAR = 12
MIN_STREAK_MONTHS = 3


def monthly_trend(opportunities: DataFrame) -> DataFrame:
    """Aggregate gifts, donors and revenue by gift type and month, with prior-year and trailing 12-month metrics.

    The rolling distinct donor count is a running sum of entry and exit events, which avoids replicating each gift
    12 times. A donor enters the count when they give and exits 12 months later unless they have given again.
    """
    gifts = won_gifts(opportunities).filter("close_date IS NOT NULL")
    donor_months = gifts.groupBy(
        col("opportunity_type").alias("gift_type"),
        "contact_id",
        month_index("close_date").alias("month"),
    ).agg(count("*").alias("gifts"), F.sum("amount").alias("amount"))
    next_gift_month = lead("month").over(
        Window.partitionBy("gift_type", "contact_id").orderBy("month")
    )
    active_intervals = donor_months.withColumns(
        {
            "until": least(next_gift_month, col("month") + MONTHS_PER_YEAR),
            "donors": expr("int(contact_id IS NOT NULL)"),
        }
    )
    events = active_intervals.selectExpr(
        "gift_type",
        """stack(2, month, gifts, amount, donors, 0,
                    until, 0L, NULL, 0, donors) AS (month, gifts, amount, entering, leaving)""",
    )
    monthly_totals = events.groupBy("gift_type", "month").agg(
        F.sum("gifts").alias("gift_count"),
        F.sum("entering").alias("donor_count"),
        F.sum("leaving").alias("leaving"),
        money_sum("amount").alias("total_amount"),
    )
    running_window = Window.partitionBy("gift_type").orderBy("month")
    prior_year_window = running_window.rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    trailing_year_window = running_window.rangeBetween(1 - MONTHS_PER_YEAR, 0)
    return monthly_totals.select(
        "gift_type",
        month_start(col("month")).alias("month_start"),
        "gift_count",
        "donor_count",
        "total_amount",
        F.max(expr("if(gift_count > 0, total_amount, NULL)"))
        .over(prior_year_window)
        .alias("prior_year_amount"),
        to_money(F.sum("total_amount").over(trailing_year_window)).alias(
            "trailing_amount"
        ),
        F.sum(expr("donor_count - leaving"))
        .over(running_window)
        .alias("trailing_donors"),
    ).filter("gift_count > 0")


def giving_streaks(
    opportunities: DataFrame, as_of: date, min_months: int = MIN_STREAK_MONTHS
) -> DataFrame:
    """Find each donor's streaks of consecutive giving months, and flag those that include the ``as_of`` month."""
    donor_months = (
        gifts_to_date(opportunities, as_of)
        .groupBy("contact_id", month_index("close_date").alias("month"))
        .agg(count("*").alias("gifts"), F.sum("amount").alias("amount"))
    )
    streak_id = col("month") - row_number().over(
        Window.partitionBy("contact_id").orderBy("month")
    )
    streaks = (
        donor_months.withColumn("streak", streak_id)
        .groupBy("contact_id", "streak")
        .agg(
            month_start(F.min("month")).alias("first_month"),
            month_start(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("gifts").alias("gift_count"),
            money_sum("amount").alias("total_amount"),
        )
    )
    is_current = col("last_month") == day(as_of.replace(day=1))
    return (
        streaks.filter(col("month_count") >= min_months)
        .drop("streak")
        .withColumn("is_current", is_current)
    )


def tier_history(opportunities: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each donor's giving tier. Refunds can move a donor to a lower tier."""
    donor_window = Window.partitionBy("contact_id").orderBy("close_date")
    tier_changes = (
        daily_giving(donor_gifts(opportunities), "contact_id")
        .withColumn("giving_tier", giving_tier(col("giving_to_date")))
        .withColumn("previous_tier", lag("giving_tier").over(donor_window))
        .filter("giving_tier IS DISTINCT FROM previous_tier")
    )
    return tier_changes.select(
        "contact_id",
        col("close_date").alias("valid_from"),
        lead("close_date").over(donor_window).alias("valid_to"),
        "giving_tier",
        "previous_tier",
        col("giving_to_date").alias("total_at_entry"),
    )
