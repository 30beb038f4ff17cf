"""Giving tier summaries, RFM scores, donor rankings and gift size percentiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    upper,
    year,
)

from almoner.functions import giving
from almoner.functions.text import trim_to_null
from almoner.operators.ranking import with_quantile_scores
from almoner.operators.reshape import union_all
from almoner.plans.crm.donor_mart import lifetime_gift_count, lifetime_giving
from almoner.plans.crm.gifts import donor_gifts, donor_totals, gifts_to_date, won_gifts
from almoner.sources.scratch import materialize
from almoner.sources.tables import literal_table

RFM_LEVELS = 5
PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of each year's approximate percentiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def tier_summary(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Aggregate contact counts and giving by tier and frequency category, with subtotals labelled ``All``."""
    totals = (
        donor_gifts(opportunities)
        .groupBy("contact_id")
        .agg(lifetime_giving(), lifetime_gift_count())
    )
    contact_totals = (
        contacts.select("contact_id")
        .dropna()
        .distinct()
        .join(totals, "contact_id", "left")
    )
    group_totals = contact_totals.groupBy(
        giving.giving_tier(giving.to_money("lifetime_giving_amount")).alias("tier"),
        giving.frequency_category(giving.zero_if_null("lifetime_gift_count")).alias(
            "category"
        ),
    ).agg(count("*").alias("contacts"), F.sum("lifetime_giving_amount").alias("amount"))
    with_subtotals = group_totals.withColumn(
        "tier", expr("explode(array(tier, 'All'))")
    ).withColumn("category", expr("explode(array(category, 'All'))"))
    grand_total = [{"tier": "All", "category": "All"}]
    grand_total_placeholder = literal_table(
        contacts.sparkSession, grand_total, "tier string, category string"
    )
    summary = (
        union_all(with_subtotals, grand_total_placeholder)
        .groupBy(
            col("tier").alias("giving_tier"),
            col("category").alias("donor_frequency_category"),
        )
        .agg(
            giving.count_sum("contacts").alias("contact_count"),
            giving.money_sum("amount").alias("total_amount"),
        )
    )
    # Each grouping level sums to the grand total, and its window partition has at most 35 rows.
    by_level = Window.partitionBy(
        expr("giving_tier = 'All'"), expr("donor_frequency_category = 'All'")
    )
    return summary.withColumn(
        "amount_share",
        giving.safe_divide("total_amount", F.sum("total_amount").over(by_level)),
    )


def recency_frequency_amount(gifts: DataFrame, as_of: date) -> DataFrame:
    """Compute ``days_since_last_gift``, ``gift_count`` and ``total_amount`` for each donor."""
    return gifts.groupBy("contact_id").agg(
        giving.days_since_last_gift(F.max("close_date"), as_of).alias(
            "days_since_last_gift"
        ),
        count("*").alias("gift_count"),
        giving.money_sum("amount").alias("total_amount"),
    )


def rfm_scores(opportunities: DataFrame, as_of: date) -> DataFrame:
    """Score every donor from 1 to 5 on recency, frequency and monetary value, using exact quintiles of all donors."""
    donors = materialize(
        recency_frequency_amount(gifts_to_date(opportunities, as_of), as_of)
    )
    measures = {
        "recency_score": -col("days_since_last_gift"),
        "frequency_score": col("gift_count"),
        "monetary_score": col("total_amount"),
    }
    return with_quantile_scores(donors, measures, RFM_LEVELS)


def top_by_state(
    contacts: DataFrame, opportunities: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's ``top_n`` donors and their share of its giving. Null states are ranked as one group."""
    contact_states = contacts.groupBy("contact_id").agg(
        F.max(upper(trim_to_null("mailing_state"))).alias("state")
    )
    donors = contact_states.join(
        donor_totals(opportunities).filter("donor_total > 0"), "contact_id"
    )
    # A rank-only window lets Spark apply the top-N limit in each task before the shuffle.
    rank_window = Window.partitionBy("state").orderBy(desc("donor_total"), "contact_id")
    top_donors = donors.withColumn("state_rank", row_number().over(rank_window)).filter(
        f"state_rank <= {top_n:d}"
    )
    state_totals = donors.groupBy(col("state").alias("of_state")).agg(
        F.sum("donor_total").alias("state_total")
    )
    return top_donors.join(state_totals, expr("state <=> of_state")).select(
        "state",
        "state_rank",
        "contact_id",
        col("donor_total").alias("lifetime_amount"),
        giving.safe_divide("donor_total", "state_total").alias("state_share"),
    )


def gift_size_quantiles(
    opportunities: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of positive gift amounts for each year, using mergeable quantile sketches."""
    gifts = won_gifts(opportunities).filter("amount > 0 AND close_date IS NOT NULL")
    fractions = [percentile / 100 for percentile in percentiles]
    yearly_quantiles = gifts.groupBy(year("close_date").alias("gift_year")).agg(
        count("*").alias("gift_count"),
        percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("amounts"),
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "amounts"))
    exploded = yearly_quantiles.select(
        "gift_year", "gift_count", estimates.alias("percentile", "approx_amount")
    )
    return exploded.select("gift_year", "percentile", "gift_count", "approx_amount")
