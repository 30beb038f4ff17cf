"""Campaign response propensity model.

Features for a solicitation use only data available at the start of its year. The model is trained on
solicitations from all years before the scoring year, which prevents target leakage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p, xxhash64

from almoner.operators.regression import fit_model, predict
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.plans.campaigns.returns import deduplicate_campaigns
from almoner.plans.crm.gifts import donor_gifts
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Warehouse

MODEL_TABLE = "models.campaign_response"

# Smooth historical response rates toward a prior of 1 in 7, so that short histories carry little weight.
PRIOR_RESPONSES = 0.5
PRIOR_REFUSALS = 3.0


def score_solicitations(
    warehouse: Warehouse,
    campaigns: DataFrame,
    members: DataFrame,
    opportunities: DataFrame,
    year: int,
) -> DataFrame:
    """Fit and store the model, then score every campaign-contact pair solicited in or after ``year``."""
    solicitations = materialize(
        build_solicitation_history(campaigns, members, opportunities, year)
    )
    features = _features()
    model = fit_model(
        solicitations.filter(f"year < {year}"), features, col("responded"), "binomial"
    )
    score = predict(warehouse.replace(MODEL_TABLE, model), features)
    return solicitations.filter(f"year = {year}").select(
        "campaign_id", "contact_id", "responded", score.alias("score")
    )


def build_solicitation_history(
    campaigns: DataFrame, members: DataFrame, opportunities: DataFrame, year: int
) -> DataFrame:
    """Return solicitations through ``year``, each with its outcome and cumulative counts from prior years.

    Solicitations made after ``year`` are assigned to ``year``.
    """
    valid_members = members.dropna(subset=["campaign_id", "contact_id", "created_date"])
    hot_campaign_keys, hot_contact_keys = (
        find_hot_keys(valid_members, [key]) for key in ("campaign_id", "contact_id")
    )
    solicitations = materialize(
        valid_members.groupBy(
            "campaign_id",
            "contact_id",
            expr(f"least(year(created_date), {year}) AS year"),
        ).agg(expr("bool_or(has_responded IS TRUE) AS responded"))
    )
    years = sorted(
        {year, *(row.year for row in solicitations.select("year").distinct().collect())}
    )
    outcomes = solicitations.selectExpr(
        "*", "1L AS asks", "bigint(responded) AS responses"
    )
    gifts = donor_gifts(opportunities).selectExpr(
        "contact_id", "year(close_date) AS year", "1L AS gifts"
    )
    contact_events = outcomes.unionByName(gifts, allowMissingColumns=True)
    contact_history = _cumulative_totals_before_year(
        contact_events, "contact_id", years, ["asks", "responses", "gifts"]
    )

    # Hash the type to get a non-null join key, so that campaigns without a type form their own group.
    campaign_types = deduplicate_campaigns(campaigns).select(
        "campaign_id", "campaign_type"
    )
    campaign_years = materialize(
        outcomes.groupBy("campaign_id", "year")
        .agg(F.sum("asks").alias("asks"), F.sum("responses").alias("responses"))
        .join(campaign_types, "campaign_id", "left")
        .withColumn("type_id", xxhash64("campaign_type"))
    )
    prior_campaign_totals = _cumulative_totals_before_year(
        campaign_years, "campaign_id", years, ["asks", "responses"]
    )
    prior_type_totals = _cumulative_totals_before_year(
        campaign_years, "type_id", years, ["asks", "responses"]
    )
    campaign_history = salted_join(
        campaign_years.select("campaign_id", "year", "type_id"),
        prior_type_totals,
        ["type_id", "year"],
        "left",
    ).join(prior_campaign_totals, ["campaign_id", "year"], "left")

    enriched = salted_join(
        solicitations,
        campaign_history,
        ["campaign_id", "year"],
        "left",
        hot_campaign_keys,
    )
    enriched = salted_join(
        enriched, contact_history, ["contact_id", "year"], "left", hot_contact_keys
    )
    return enriched.drop("type_id").fillna(0)


def _cumulative_totals_before_year(
    events: DataFrame, key: str, years: list[int], count_columns: Sequence[str]
) -> DataFrame:
    """Sum ``count_columns`` over all prior years, for each key and each year in ``years``."""
    prefix = key.removesuffix("_id")

    def build_totals_sql(year: int) -> str:
        sums = (
            f"sum({column}) FILTER (WHERE year < {year}) AS {prefix}_{column}"
            for column in count_columns
        )
        return f"struct({year} AS year, {', '.join(sums)})"

    histories = events.groupBy(key).agg(
        expr(f"array({', '.join(map(build_totals_sql, years))}) AS history")
    )
    return histories.selectExpr(key, "inline(history)")


def _features() -> dict[str, Column]:
    def log_odds(prefix: str) -> Column:
        responses_col = f"{prefix}_responses"
        solicitations_col = f"{prefix}_asks"
        return expr(
            f"ln(({responses_col} + {PRIOR_RESPONSES}D) / ({solicitations_col} - {responses_col} + {PRIOR_REFUSALS}D))"
        )

    return {
        "contact_response_odds": log_odds("contact"),
        "campaign_response_odds": log_odds("campaign"),
        "type_response_odds": log_odds("type"),
        "times_asked": log1p("contact_asks"),
        "gifts_made": log1p("contact_gifts"),
        "has_given": expr("contact_gifts > 0"),
    }
