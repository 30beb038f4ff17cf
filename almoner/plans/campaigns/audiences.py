"""Campaign reach estimates and audience overlap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
    year,
)

from almoner.functions.giving import count_sum
from almoner.operators.reshape import union_with_source
from almoner.operators.similarity import find_overlapping_sets
from almoner.plans.crm.gifts import responders

# 2^14 registers give a standard error under 1% in at most 16 KB. Small audiences are counted exactly.
SKETCH_PRECISION = 14


def audience_overlap(members: DataFrame) -> DataFrame:
    """Return campaign pairs that share at least two responders, whose giving the mart counts for both."""
    audiences = responders(members).selectExpr(
        "campaign_id AS owner", "contact_id AS item"
    )
    return find_overlapping_sets(audiences.dropna().distinct()).selectExpr(
        "owner_a AS campaign_a",
        "owner_b AS campaign_b",
        "shared AS shared_responders",
        "size_a AS responders_a",
        "size_b AS responders_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def build_reach_sketches(members: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the solicited contacts for each campaign and year."""
    solicitations = members.dropna(subset=["campaign_id", "contact_id", "created_date"])
    # Hash the id first: sketches ignore the empty string, which is a valid id.
    return solicitations.groupBy(
        "campaign_id", year("created_date").alias("added_year")
    ).agg(
        count("*").alias("member_rows"),
        hll_sketch_agg(xxhash64("contact_id"), SKETCH_PRECISION).alias("contacts"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct solicited contacts per campaign, per year and overall, using only the sketches."""
    aggregations = (
        count_sum("member_rows").alias("member_rows"),
        hll_sketch_estimate(hll_union_agg("contacts")).alias("approx_contacts"),
    )
    grains = {"campaign": ["campaign_id"], "year": ["added_year"], "all": []}
    report = union_with_source(
        {
            grain: sketches.groupBy(keys).agg(*aggregations)
            for grain, keys in grains.items()
        },
        "grain",
    )
    return report.select(
        "grain", "campaign_id", "added_year", "member_rows", "approx_contacts"
    )
