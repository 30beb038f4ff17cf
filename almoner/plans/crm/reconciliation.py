"""Reconcile mart revenue against source gifts, to the cent.

A gift's weight is the number of times a mart column counts it: zero if it matches no mart row, and more than one
if IDs or memberships are duplicated. Weights are derived from raw row counts, independently of the marts, so
``mart_amount = source_amount - missed_amount + excess_amount`` is an independent check of the stored values.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from almoner.functions.giving import count_sum, money_sum, zero_if_null
from almoner.operators.reshape import union_with_source, union_all
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.plans.crm import build, staging
from almoner.plans.crm.catalog import is_current_schema, read_crm_schema
from almoner.plans.crm.gifts import responders, won_gifts
from almoner.sources.warehouse import Warehouse

RESPONSE_KEY = ["contact_id", "campaign_id"]


def reconcile_schema(
    warehouse: Warehouse, schema: str, as_of: date | None = None
) -> DataFrame:
    """Rebuild both marts from a catalog schema's raw tables and reconcile the totals of three revenue columns."""
    if warehouse.catalog and is_current_schema(warehouse.spark, schema):
        raise ValueError(
            f"The mart {build.DONOR_MART} would replace the raw table in {schema}. USE another schema."
        )
    raw = read_crm_schema(warehouse.spark, schema)
    build.rebuild_marts(warehouse, raw, as_of)

    gifts = won_gifts(staging.stage_opportunities(raw["crm_opportunity"]))
    response_weights = _response_weights(
        staging.stage_campaigns(raw["crm_campaign"]),
        staging.stage_campaign_members(raw["crm_campaign_member"]),
    )
    weights_by_responder = response_weights.groupBy("contact_id").agg(
        F.sum("weight").alias("weight")
    )
    measures = {
        "lifetime_giving_amount": (
            build.DONOR_MART,
            _contact_weights(staging.stage_contacts(raw["crm_contact"])),
        ),
        "total_revenue_to_date": (build.CAMPAIGN_MART, weights_by_responder),
        "direct_campaign_revenue": (build.CAMPAIGN_MART, response_weights),
    }
    reconciliations = {
        measure: _reconcile_column(
            gifts, weights, warehouse.read(mart).selectExpr(f"{measure} AS stored")
        )
        for measure, (mart, weights) in measures.items()
    }
    return union_with_source(reconciliations, "measure")


def _contact_weights(contacts: DataFrame) -> DataFrame:
    """Weight each contact ID by its row count squared, since each of its n rows counts its gifts n times."""
    row_count = count("*").cast("decimal(18,0)")
    return contacts.groupBy("contact_id").agg((row_count * row_count).alias("weight"))


def _response_weights(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Weight each (contact, campaign) pair by its responding membership count times the campaign's row count."""
    responses = responders(members).dropna(subset=RESPONSE_KEY)
    member_counts = responses.groupBy(RESPONSE_KEY).agg(count("*").alias("memberships"))
    campaign_counts = campaigns.groupBy("campaign_id").agg(
        count("*").cast("decimal(18,0)").alias("copies")
    )
    joined = salted_join(
        member_counts,
        campaign_counts,
        ["campaign_id"],
        hot=find_hot_keys(responses, ["campaign_id"]),
    )
    return joined.selectExpr(*RESPONSE_KEY, "memberships * copies AS weight")


def _reconcile_column(
    gifts: DataFrame, weights: DataFrame, mart_values: DataFrame
) -> DataFrame:
    """Return one row reconciling gifts with a mart column. ``weights`` is joined on all its columns but ``weight``."""
    join_keys = [column for column in weights.columns if column != "weight"]
    totals = gifts.groupBy(join_keys).agg(
        count("*").alias("gifts"), F.sum("amount").alias("amount")
    )
    weight = zero_if_null("weight")
    gift_count = col("gifts")
    amount = col("amount")
    return union_all(totals.join(weights, join_keys, "left"), mart_values).agg(
        money_sum(amount).alias("source_amount"),
        count_sum(when(weight == 0, gift_count)).alias("missed_gifts"),
        money_sum(when(weight == 0, amount)).alias("missed_amount"),
        count_sum(when(weight > 1, gift_count)).alias("multiplied_gifts"),
        money_sum(when(weight > 1, amount * (weight - 1))).alias("excess_amount"),
        money_sum("stored").alias("mart_amount"),
    )
