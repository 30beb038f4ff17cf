"""Flatten the golden documents into organisation profiles for reporting tools.

This module reads the JSON Lines export as an external consumer would, so each delivery also validates that the
export is well-formed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, from_json, inline, lit

from almoner.functions.clock import utc_now
from almoner.functions.giving import count_sum, money_sum
from almoner.plans.nonprofits.documents import DOCUMENT_SCHEMA
from almoner.plans.nonprofits.refresh import EXPORT_TABLE
from almoner.sources.warehouse import Warehouse

PROFILES_TABLE = "delivery.org_profiles"
RECEIPTS_TABLE = "delivery.receipts"


def deliver_profiles(warehouse: Warehouse) -> DataFrame:
    """Overwrite the profiles and append a delivery receipt once per rebuild, then return the profiles."""
    export = warehouse.current_version(EXPORT_TABLE)
    if not warehouse.has_batch(PROFILES_TABLE, export.number):
        warehouse.replace(
            PROFILES_TABLE,
            org_profiles(warehouse.read_version(export)),
            batch=export.number,
        )
    profiles = warehouse.read(PROFILES_TABLE)
    receipt = profiles.agg(
        lit(export.number).alias("rebuild_no"),
        count("*").alias("org_count"),
        count_sum("filing_count").alias("filing_count"),
        count_sum("grant_count").alias("grant_count"),
        utc_now().alias("delivered_at"),
    )
    warehouse.append(RECEIPTS_TABLE, receipt, export.number)
    return profiles


def org_profiles(json_lines: DataFrame) -> DataFrame:
    """Build one profile per organisation with its latest filing, grant totals and top funder by amount."""
    parsed = from_json("value", DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    documents = json_lines.select(inline(array(parsed))).selectExpr(
        "org_id",
        "size(filings) AS filing_count",
        "array_max(transform(filings, f -> struct(f.tax_year, f.filing_id, f.revenue))) AS latest",
        "grants",
    )
    grants = documents.selectExpr(
        "org_id",
        "filing_count",
        "latest",
        "posexplode_outer(grants) AS (position, award)",
    )
    funder_totals = grants.groupBy("org_id", "award.funder_id").agg(
        expr("sum(if(position > 0, 0, filing_count)) AS filings"),
        F.max("latest").alias("latest"),
        count("award").alias("grants"),
        money_sum("award.amount").alias("amount"),
    )
    return funder_totals.groupBy("org_id").agg(
        F.sum("filings").alias("filing_count"),
        expr("max(latest).tax_year AS latest_tax_year"),
        expr("max(latest).revenue AS latest_revenue"),
        F.sum("grants").alias("grant_count"),
        count("funder_id").alias("funder_count"),
        money_sum("amount").alias("grant_amount"),
        expr(
            "min_by(funder_id, (-amount, funder_id)) FILTER (WHERE funder_id IS NOT NULL) AS top_funder_id"
        ),
    )
