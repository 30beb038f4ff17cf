"""Data quality checks for CRM values that pass the key checks but still distort the marts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from almoner.functions.clock import day
from almoner.functions.giving import to_money
from almoner.operators.quality import check_rules
from almoner.operators.reshape import union_with_source
from almoner.plans.crm.gifts import donor_gifts

# The stages in which an opportunity should be marked as won.
WON_STAGES = ("Closed Won", "Posted")

# Lower bound for valid gift dates. Source systems use placeholder dates from 1900 for unknown values.
EARLIEST_GIFT_DATE = date(1950, 1, 1)


def count_rule_violations(
    opportunities: DataFrame, campaigns: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Count rows with implausible or inconsistent values, per staging model and rule."""
    is_won = col("is_won")
    close_date = col("close_date")
    opportunity_rules = {
        "gift_without_amount": is_won & col("amount").isNull(),
        "gift_without_date": is_won & close_date.isNull(),
        "gift_date_implausible": is_won
        & ~close_date.between(day(EARLIEST_GIFT_DATE), day(as_of)),
        "stage_contradicts_won": is_won != col("stage_name").isin(*WON_STAGES),
    }
    campaign_rules = {
        "negative_cost": expr("actual_cost < 0"),
        "ends_before_start": expr("end_date < start_date"),
    }
    member_rules = {
        "date_contradicts_response": expr(
            "has_responded <> (first_responded_date IS NOT NULL)"
        ),
        "responded_before_added": expr("first_responded_date < date(created_date)"),
    }
    reports = {
        "stg_opportunities": check_rules(opportunities, opportunity_rules),
        "stg_campaigns": check_rules(campaigns, campaign_rules),
        "stg_campaign_members": check_rules(members, member_rules),
    }
    return union_with_source(reports, "model")


def find_duplicate_gifts(opportunities: DataFrame) -> DataFrame:
    """Find gifts with the same contact, close date and amount, and compute the potentially overcounted amount."""
    match_keys = ["contact_id", "close_date", "amount"]
    gifts = donor_gifts(opportunities).dropna(subset=match_keys)
    counts = gifts.groupBy(*match_keys).agg(
        count("*").alias("entry_count"),
        F.min("opportunity_id").alias("first_id"),
        F.max("opportunity_id").alias("last_id"),
    )
    return counts.filter("entry_count > 1").withColumn(
        "excess_amount", to_money(expr("amount * (entry_count - 1)"))
    )
