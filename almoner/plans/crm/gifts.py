"""Gift and response filters, and the base aggregations shared by most fundraising models."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from almoner.functions.clock import day
from almoner.functions.giving import to_money, money_sum, safe_divide


def won_gifts(opportunities: DataFrame) -> DataFrame:
    """Return gifts, defined as won opportunities regardless of stage or closed status."""
    return opportunities.filter("is_won")


def donor_gifts(opportunities: DataFrame) -> DataFrame:
    """Return gifts with a non-null contact ID."""
    return won_gifts(opportunities).filter("contact_id IS NOT NULL")


def gifts_to_date(opportunities: DataFrame, as_of: date) -> DataFrame:
    """Return gifts with a non-null contact ID and a close date on or before ``as_of``."""
    return donor_gifts(opportunities).filter(col("close_date") <= day(as_of))


def responders(members: DataFrame) -> DataFrame:
    """Return memberships flagged as responded, regardless of member status."""
    return members.filter("has_responded")


def donor_totals(opportunities: DataFrame) -> DataFrame:
    """Aggregate ``gift_count`` and ``donor_total`` per contact. The total is null if all amounts are null.

    Gifts with a null contact ID form a single group.
    """
    by_contact = won_gifts(opportunities).groupBy("contact_id")
    return by_contact.agg(
        count("*").alias("gift_count"), F.sum("amount").alias("donor_total")
    )


def average_ltv(opportunities: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Return a single row with the average donor lifetime value used in campaign projections.

    ``avg_lifetime_value`` treats all gifts with a null contact ID as one donor, which can inflate it;
    ``avg_identified_value`` excludes them. Pass ``totals`` to reuse precomputed ``donor_totals``.
    """
    totals = donor_totals(opportunities) if totals is None else totals
    identified_total = expr("if(contact_id IS NULL, NULL, donor_total)")
    return totals.agg(
        count("donor_total").alias("donor_groups"),
        money_sum("donor_total").alias("total_amount"),
        safe_divide(F.sum("donor_total"), count("donor_total")).alias(
            "avg_lifetime_value"
        ),
        safe_divide(F.sum(identified_total), count(identified_total)).alias(
            "avg_identified_value"
        ),
    )


def daily_giving(gifts: DataFrame, key: str) -> DataFrame:
    """Compute the daily total (``day_amount``) and running total (``giving_to_date``) per key and close date.

    Pre-aggregating limits each window partition to one row per day, however many gifts a key has.
    """
    dated_gifts = gifts.filter(f"{key} IS NOT NULL AND close_date IS NOT NULL")
    daily_totals = dated_gifts.groupBy(key, "close_date").agg(
        money_sum("amount").alias("day_amount")
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("close_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_totals.withColumn(
        "giving_to_date", to_money(F.sum("day_amount").over(running_window))
    )
