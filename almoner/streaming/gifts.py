"""Live fundraising metrics from streams of staged opportunities and campaign members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_add,
    explode,
    expr,
    floor,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from almoner.functions.giving import giving_tier, to_money, money_sum
from almoner.operators import incremental
from almoner.operators.reshape import union_all
from almoner.operators.skew import find_hot_keys, is_small, salted_join
from almoner.plans.crm.donor_mart import (
    first_last_gift,
    lifetime_gift_count,
    lifetime_giving,
)
from almoner.plans.crm.gifts import donor_gifts, responders, won_gifts
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Warehouse
from almoner.streaming.runner import batch_writer, upsert_writer

DONOR_TIERS_TABLE = "live.donor_tiers"
DAILY_REVENUE_TABLE = "live.campaign_daily_revenue"
CONVERSIONS_TABLE = "live.response_conversions"
CANDIDATES_TABLE = "live.conversion_candidates"

CONVERSION_DAYS = 30


def donor_tiers_writer(
    warehouse: Warehouse, opportunities: DataFrame
) -> DataStreamWriter:
    """Build a writer that tracks lifetime giving in streaming state and upserts the donors changed by each batch."""
    _, last_gift = first_last_gift()
    by_donor = donor_gifts(opportunities).groupBy("contact_id")
    donors = by_donor.agg(lifetime_giving(), lifetime_gift_count(), last_gift)
    tiers = donors.withColumn("giving_tier", giving_tier(col("lifetime_giving_amount")))
    return upsert_writer(warehouse, DONOR_TIERS_TABLE, tiers, ["contact_id"])


def daily_revenue_writer(
    warehouse: Warehouse, opportunities: DataFrame
) -> DataStreamWriter:
    """Build a writer that deduplicates gifts and adds them to daily campaign totals.

    ``dropDuplicates`` would send all duplicates of a gift to one task, whereas an aggregation combines them
    before the shuffle. A gift is new if all of its occurrences have the same batch timestamp.
    """
    key = ["campaign_id", "gift_date"]
    gifts = won_gifts(opportunities).dropna(subset=["campaign_id", "close_date"])
    by_gift = gifts.withColumn("seen", current_timestamp()).groupBy(*gifts.columns)
    new_gifts = (
        by_gift.agg(expr("min(seen) = max(seen) AS is_new"))
        .filter("is_new")
        .select(
            "campaign_id",
            col("close_date").alias("gift_date"),
            expr("1L AS gift_count"),
            to_money("amount").alias("total_amount"),
            col("amount").alias("largest_gift"),
        )
    )

    def aggregate_revenue(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy(*key).agg(
            F.sum("gift_count").alias("gift_count"),
            money_sum("total_amount").alias("total_amount"),
            F.max("largest_gift").alias("largest_gift"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incremental.merge(
            warehouse, DAILY_REVENUE_TABLE, batch_df, key, aggregate_revenue, batch_id
        )

    return batch_writer(warehouse, DAILY_REVENUE_TABLE, new_gifts, write_batch)


def conversions_writer(
    warehouse: Warehouse, members: DataFrame, opportunities: DataFrame
) -> DataStreamWriter:
    """Build a writer that joins each response to the contact's gifts to that campaign within the next 30 days.

    A match is appended by the batch in which its second row arrives. Candidate rows are buffered in a table
    rather than in stream-stream join state, because that join cannot split a hot key across tasks.
    """
    join_keys = ("campaign_id", "contact_id")
    responses = responders(members).selectExpr(
        *join_keys,
        "first_responded_date AS day",
        "campaign_member_id AS row_id",
        "false AS is_gift"
    )
    gifts = won_gifts(opportunities).selectExpr(
        *join_keys,
        "close_date AS day",
        "opportunity_id AS row_id",
        "true AS is_gift",
        "amount"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df)
        stored_df = _prune_candidates(
            incremental.read_table_or_empty(warehouse, CANDIDATES_TABLE, new_df), new_df
        )
        pairs = union_all(
            _join_conversions(new_df, union_all(new_df, stored_df)),
            _join_conversions(stored_df, new_df),
        )
        warehouse.append(CONVERSIONS_TABLE, pairs, batch_id)
        warehouse.append(
            CANDIDATES_TABLE, new_df.sortWithinPartitions("period"), batch_id
        )

    events = union_all(responses, gifts).dropna(subset=[*join_keys, "day"])
    return batch_writer(
        warehouse,
        CANDIDATES_TABLE,
        events.withColumn("period", _time_bucket(col("day"))),
        write_batch,
    )


def _time_bucket(day: Column) -> Column:
    """Bucket dates so that a response and its matching gifts fall in the same or adjacent buckets."""
    return floor(unix_date(day) / (CONVERSION_DAYS + 1))


def _prune_candidates(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Filter stored candidates to the batch's time buckets and adjacent ones. Small inputs are not filtered."""
    if is_small(stored_df):
        return stored_df
    buckets = {
        row.period + offset
        for row in new_df.select("period").distinct().collect()
        for offset in (-1, 0, 1)
    }
    return stored_df.filter(col("period").isin(sorted(buckets)))


def _join_conversions(response_events: DataFrame, gift_events: DataFrame) -> DataFrame:
    """Range join responses to gifts, using only the one or two time buckets that each conversion window overlaps."""
    join_keys = ["campaign_id", "contact_id", "period"]
    window_buckets = explode(
        sequence("period", _time_bucket(date_add("day", CONVERSION_DAYS)))
    )
    responses = response_events.filter("NOT is_gift").withColumn(
        "period", window_buckets
    )
    responses = responses.selectExpr(
        *join_keys, "row_id AS campaign_member_id", "day AS responded_on"
    )
    gifts = gift_events.filter("is_gift").selectExpr(
        *join_keys, "row_id AS opportunity_id", "day", "amount"
    )
    pairs = salted_join(
        responses, gifts, join_keys, hot_right=find_hot_keys(gifts, join_keys)
    ).selectExpr(
        "campaign_member_id",
        "opportunity_id",
        "campaign_id",
        "contact_id",
        "amount",
        "datediff(day, responded_on) AS days_to_gift",
    )
    return pairs.filter(col("days_to_gift").between(0, CONVERSION_DAYS))
