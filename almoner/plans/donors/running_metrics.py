"""Incremental updates to the donor mart's giving metrics.

Sums, counts and min/max dates can be merged directly. The distinct campaign count is not additive, so a second
table tracks the campaigns each donor has supported.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from almoner.functions.giving import count_sum, money_sum, safe_divide
from almoner.operators import incremental
from almoner.operators.reshape import union_all
from almoner.plans.crm.gifts import donor_gifts
from almoner.plans.crm.staging import stage_opportunities
from almoner.sources.warehouse import Warehouse
from almoner.streaming.merges import TimedMerge

METRICS_TABLE = "donor_metrics"
SUPPORT_TABLE = "donor_campaigns"


def catch_up(
    warehouse: Warehouse, data_dir: str, since: datetime, batches: int
) -> None:
    """Idempotently merge all gifts that have arrived since the last run, including late-arriving ones.

    Gifts whose ``created_date`` is null or before ``since`` are merged first. The rest are split into ``batches``
    batches and merged in ``created_date`` order.
    """

    def stage_gifts(df: DataFrame) -> DataFrame:
        columns = (
            "opportunity_id",
            "contact_id",
            "campaign_id",
            "amount",
            "close_date",
            "created_date",
        )
        return donor_gifts(stage_opportunities(df)).select(*columns)

    merge = TimedMerge(
        warehouse,
        [METRICS_TABLE, SUPPORT_TABLE],
        _merge_batch,
        "created_date",
        batches,
        since,
        stage_gifts,
    )
    merge.catch_up(data_dir, "crm_opportunity")


def read_current_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the stored metrics and project them to the donor mart's columns."""
    return warehouse.read(METRICS_TABLE).select(
        "contact_id",
        "lifetime_giving_amount",
        "lifetime_gift_count",
        "first_gift_date",
        "last_gift_date",
        safe_divide("lifetime_giving_amount", "known_amounts").alias("avg_gift_amount"),
        "campaigns_supported",
    )


def _merge_batch(warehouse: Warehouse, gifts: DataFrame, batch: int) -> None:
    pairs = gifts.select("contact_id", "campaign_id").dropna().distinct()
    if warehouse.exists(SUPPORT_TABLE):
        pairs = incremental.filter_new_rows(
            pairs, warehouse.read(SUPPORT_TABLE), pairs.columns
        )
    warehouse.append(
        SUPPORT_TABLE, pairs.withColumn("batch", lit(batch).cast("bigint")), batch
    )

    new_pairs = warehouse.read(SUPPORT_TABLE).filter(col("batch") == batch)
    changes = union_all(
        new_pairs.selectExpr("contact_id", "1L AS campaigns_supported"),
        gifts.selectExpr(
            "contact_id",
            "amount AS lifetime_giving_amount",
            "bigint(opportunity_id IS NOT NULL) AS lifetime_gift_count",
            "bigint(amount IS NOT NULL) AS known_amounts",
            "close_date AS first_gift_date",
            "close_date AS last_gift_date",
        ),
    )
    incremental.merge(
        warehouse,
        METRICS_TABLE,
        changes,
        ["contact_id"],
        _combine_partial_metrics,
        batch,
    )


def _combine_partial_metrics(parts: DataFrame) -> DataFrame:
    count_columns = ("lifetime_gift_count", "known_amounts", "campaigns_supported")
    return parts.groupBy("contact_id").agg(
        money_sum("lifetime_giving_amount").alias("lifetime_giving_amount"),
        F.min("first_gift_date").alias("first_gift_date"),
        F.max("last_gift_date").alias("last_gift_date"),
        *(count_sum(column).alias(column) for column in count_columns),
    )
