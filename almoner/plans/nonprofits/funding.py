"""Grant funding analytics: share of revenue, PageRank influence, regrant depth and portfolio similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, year

from almoner.functions.giving import to_money, safe_divide, zero_if_null
from almoner.operators.graph import find_nearest_roots, weighted_page_rank
from almoner.operators.reshape import latest_per_key
from almoner.operators.similarity import jaccard_similarity_join

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85
MIN_PORTFOLIO_SIMILARITY = Fraction(1, 2)


def funding_by_year(filings: DataFrame, grants: DataFrame) -> DataFrame:
    """Compare reported revenue with grants received per organisation and year, using each year's latest filing."""
    join_keys = ["org_id", "funding_year"]
    yearly_filings = filings.selectExpr(
        "org_id", "tax_year AS funding_year", "filed_on", "filing_id", "revenue"
    )
    latest_filings = latest_per_key(
        yearly_filings.dropna(subset=join_keys), join_keys, ["filed_on", "filing_id"]
    )
    grant_totals = (
        grants.dropna(subset=["org_id", "awarded_on"])
        .distinct()
        .groupBy("org_id", year("awarded_on").alias("funding_year"))
        .agg(
            count("*").alias("grants"),
            count_distinct("funder_id").alias("funders"),
            F.sum("amount").alias("amount"),
        )
    )
    return latest_filings.join(grant_totals, join_keys, "full").select(
        *join_keys,
        "filing_id",
        "revenue",
        zero_if_null("grants").alias("grant_count"),
        zero_if_null("funders").alias("funder_count"),
        to_money("amount").alias("grant_amount"),
        when(col("revenue") > 0, safe_divide(to_money("amount"), "revenue")).alias(
            "grant_share"
        ),
    )


def compute_influence_rank(grants: DataFrame) -> DataFrame:
    """Rank organisations using PageRank with grant amounts as edge weights."""
    valid_grants = grants.filter("amount > 0 AND funder_id <> org_id").distinct()
    edges = (
        valid_grants.groupBy("funder_id", "org_id")
        .sum("amount")
        .toDF("source", "target", "weight")
    )
    ranks = weighted_page_rank(edges, RANK_ITERATIONS, RANK_DAMPING)
    return ranks.selectExpr("node AS org_id", "score", "in_degree AS funder_count")


def distance_from_origin(grants: DataFrame) -> DataFrame:
    """Find each organisation's nearest root funder (one that receives no grants) and its distance in hops."""
    edges = grants.selectExpr("funder_id AS source", "org_id AS target")
    return find_nearest_roots(edges).selectExpr(
        "node AS org_id", "depth", "root AS origin_id"
    )


def find_similar_portfolios(
    grants: DataFrame, threshold: Fraction = MIN_PORTFOLIO_SIMILARITY
) -> DataFrame:
    """Find all funder pairs whose recipient sets meet the Jaccard similarity ``threshold``."""
    portfolios = (
        grants.selectExpr("funder_id AS owner", "org_id AS item").dropna().distinct()
    )
    return jaccard_similarity_join(portfolios, threshold).toDF(
        "funder_a", "funder_b", "shared_recipients", "jaccard"
    )
