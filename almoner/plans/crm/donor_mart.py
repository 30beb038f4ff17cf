"""Donor mart: lifetime giving, tenure, recency, tier and frequency for every contact."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc_nulls_last, when

from almoner.functions import giving
from almoner.operators.skew import salted_sort, find_hot_keys, salted_join
from almoner.plans.crm.gifts import daily_giving, donor_gifts


def lifetime_giving() -> Column:
    """Return an aggregate that sums gift amounts, net of refunds."""
    return giving.money_sum("amount").alias("lifetime_giving_amount")


def lifetime_gift_count() -> Column:
    """Return an aggregate that counts gifts with a non-null ID, including those with a null amount."""
    return count("opportunity_id").alias("lifetime_gift_count")


def first_last_gift() -> tuple[Column, Column]:
    """Return aggregates for the earliest and latest gift dates."""
    return F.min("close_date").alias("first_gift_date"), F.max("close_date").alias(
        "last_gift_date"
    )


def average_gift() -> Column:
    """Return an aggregate that averages the non-null gift amounts."""
    return giving.safe_divide(F.sum("amount"), count("amount")).alias("avg_gift_amount")


def campaigns_supported() -> Column:
    """Return an aggregate that counts the distinct campaigns that gifts are tagged with."""
    return count_distinct("campaign_id").alias("campaigns_supported")


def giving_metrics(opportunities: DataFrame) -> DataFrame:
    """Return one row of lifetime metrics for each contact with at least one gift."""
    agg_exprs = (
        lifetime_giving(),
        lifetime_gift_count(),
        *first_last_gift(),
        average_gift(),
    )
    return (
        donor_gifts(opportunities)
        .groupBy("contact_id")
        .agg(*agg_exprs, campaigns_supported())
    )


def attach_giving_metrics(contacts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join giving metrics to every contact row, with zeros for non-donors and nulls for rows with a null ID.

    Gifts are counted once per contact row, so an ID that appears twice reports double its amount and
    gift count. The key checks are meant to catch these duplicates.
    """
    hot_keys = find_hot_keys(contacts, ["contact_id"])
    row_count = count("*")
    if hot_keys:
        # A window would shuffle all rows for a hot key into one task, so count the IDs in a separate scan.
        id_counts = (
            contacts.filter("contact_id IS NOT NULL")
            .groupBy("contact_id")
            .agg(row_count.alias("copies"))
        )
        joined = salted_join(
            contacts,
            id_counts.join(metrics, "contact_id", "left"),
            ["contact_id"],
            "left",
            hot_keys,
        )
    else:
        with_counts = contacts.withColumn(
            "copies", row_count.over(Window.partitionBy("contact_id"))
        )
        joined = salted_join(with_counts, metrics, ["contact_id"], "left", hot_keys)
    metric_exprs = {
        "lifetime_giving_amount": giving.to_money(
            F.expr("lifetime_giving_amount * copies")
        ),
        "lifetime_gift_count": giving.zero_if_null(
            F.expr("lifetime_gift_count * copies")
        ),
        "campaigns_supported": giving.zero_if_null("campaigns_supported"),
    }
    has_id = col("contact_id").isNotNull()
    return joined.withColumns(
        {name: when(has_id, expr) for name, expr in metric_exprs.items()}
    ).drop("copies")


def build_contact_mart(
    contacts: DataFrame, opportunities: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the donor mart with one row per input contact row. ``as_of`` defaults to today."""
    gift_count = col("lifetime_gift_count")
    return attach_giving_metrics(contacts, giving_metrics(opportunities)).withColumns(
        {
            "is_donor": giving.is_donor(gift_count),
            "donor_tenure_years": giving.donor_tenure_years("first_gift_date", as_of),
            "giving_tier": giving.giving_tier(col("lifetime_giving_amount")),
            "days_since_last_gift": giving.days_since_last_gift(
                "last_gift_date", as_of
            ),
            "donor_frequency_category": giving.frequency_category(gift_count),
        }
    )


def sort_contacts(mart: DataFrame) -> DataFrame:
    """Sort contacts by lifetime giving, descending."""
    return salted_sort(mart, desc_nulls_last("lifetime_giving_amount"), "contact_id")


def contact_opportunities(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Join each contact row to its opportunities, won or not, with cumulative giving through each close date.

    A contact with no opportunities keeps one row.
    """
    contact_opps = opportunities.filter("contact_id IS NOT NULL").select(
        "contact_id",
        "opportunity_id",
        "opportunity_name",
        "stage_name",
        "close_date",
        "amount",
        "is_won",
    )
    hot_keys = find_hot_keys(contact_opps, ["contact_id"])
    running_totals = daily_giving(
        contact_opps.withColumn("amount", F.expr("if(is_won, amount, NULL)")),
        "contact_id",
    )
    history = salted_join(
        contact_opps, running_totals, ["contact_id", "close_date"], "left", hot=hot_keys
    )
    history = history.select(*contact_opps.columns, "giving_to_date")
    contact_names = contacts.select("contact_id", "last_name")
    return salted_join(
        contact_names, history, ["contact_id"], "left", hot_right=hot_keys
    )
