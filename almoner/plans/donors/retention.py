"""Year-over-year donor retention, cohort value and lapsed donors.

Gifts are aggregated to one row per donor and year or day before any window function runs, so window partition
sizes are bounded by the date range.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    first,
    lag,
    lead,
    max_by,
    year,
)

from almoner.functions.giving import to_money, money_sum, safe_divide
from almoner.operators.skew import NO_HOT_KEYS, find_hot_keys, salted_join
from almoner.plans.crm.gifts import gifts_to_date


def retention_by_year(opportunities: DataFrame, as_of: date) -> DataFrame:
    """Count new, retained, reactivated and lost donors for each year through the ``as_of`` year."""
    donor_window = Window.partitionBy("contact_id").orderBy("year")
    donor_years = _donor_years(opportunities, as_of).select(
        "year",
        lag("year").over(donor_window).alias("previous"),
        lead("year").over(donor_window).alias("next"),
    )
    # Each donor-year yields the donor's status in that year, plus a 'lost' row if they did not give the next year.
    outcomes = donor_years.selectExpr(
        """stack(2,
            year, CASE WHEN previous IS NULL THEN 'new'
                       WHEN previous = year - 1 THEN 'retained'
                       ELSE 'reactivated' END,
            year + 1, if(next = year + 1, NULL, 'lost')) AS (giving_year, outcome)"""
    ).filter(f"outcome IS NOT NULL AND giving_year <= {as_of.year}")
    statuses = ("new", "retained", "reactivated", "lost")
    counts = outcomes.groupBy("giving_year").agg(
        expr("count_if(outcome <> 'lost') AS donors"),
        *(
            expr(f"count_if(outcome = '{status}') AS {status}_donors")
            for status in statuses
        ),
    )
    return counts.withColumn(
        "retention_rate",
        safe_divide("retained_donors", expr("retained_donors + lost_donors")),
    )


def cohort_value(opportunities: DataFrame, as_of: date) -> DataFrame:
    """Compute annual and cumulative giving for each acquisition cohort, from its first year through ``as_of``."""
    first_year = F.min("year").over(Window.partitionBy("contact_id"))
    active_years = (
        _donor_years(opportunities, as_of)
        .withColumn("cohort_year", first_year)
        .groupBy("cohort_year", "year")
        .agg(count("*").alias("donors"), F.sum("amount").alias("amount"))
    )
    cohort_window = Window.partitionBy("cohort_year").orderBy("year")
    running_totals = active_years.withColumns(
        {
            "cohort_size": first("donors").over(cohort_window),
            "amount_so_far": F.sum("amount").over(cohort_window),
            "next_active": lead("year", 1, as_of.year + 1).over(cohort_window),
        }
    )
    # Forward-fill the running totals into years with no gifts.
    filled_years = running_totals.selectExpr(
        "*", "explode(sequence(year, next_active - 1)) AS shown"
    )
    return filled_years.select(
        "cohort_year",
        expr("shown - cohort_year AS years_since_first"),
        "cohort_size",
        expr("if(shown = year, donors, 0) AS active_donors"),
        to_money(expr("if(shown = year, amount, 0)")).alias("year_amount"),
        safe_divide("amount_so_far", "cohort_size").alias("cumulative_value_per_donor"),
    )


def lapsed_donors(
    contacts: DataFrame, opportunities: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Return known contacts who last gave before the ``as_of`` year, and how many campaigns solicited them since."""
    by_donor_day = gifts_to_date(opportunities, as_of).groupBy(
        "contact_id", "close_date"
    )
    lapsed = (
        by_donor_day.agg(money_sum("amount").alias("amount"))
        .groupBy("contact_id")
        .agg(
            F.max("close_date").alias("last_gift_date"),
            max_by("amount", "close_date").alias("last_gift_amount"),
            money_sum("amount").alias("lifetime_amount"),
        )
        .filter(year("last_gift_date") < as_of.year)
        .join(contacts.select("contact_id").distinct(), "contact_id", "semi")
    )
    asks = members.select(
        "contact_id", "campaign_id", col("created_date").cast("date").alias("asked_on")
    )
    asks = asks.dropna()
    with_asks = salted_join(
        lapsed,
        asks,
        ["contact_id"],
        "left",
        NO_HOT_KEYS,
        find_hot_keys(asks, ["contact_id"]),
    )
    campaigns_since = count_distinct(
        expr("if(asked_on > last_gift_date, campaign_id, NULL)")
    )
    with_campaign_counts = with_asks.groupBy(*lapsed.columns).agg(
        campaigns_since.alias("campaigns_since")
    )
    return with_campaign_counts.selectExpr(
        "contact_id",
        "last_gift_date",
        f"if(year(last_gift_date) = {as_of.year - 1}, 'last_year', 'earlier') AS lapse_group",
        "last_gift_amount",
        "lifetime_amount",
        "campaigns_since",
    )


def _donor_years(opportunities: DataFrame, as_of: date) -> DataFrame:
    by_donor_year = gifts_to_date(opportunities, as_of).groupBy(
        "contact_id", year("close_date").alias("year")
    )
    return by_donor_year.agg(money_sum("amount").alias("amount"))
