"""Predict each donor's lapse risk and giving amount for a target year.

Features come from point-in-time snapshots of each donor at the start of a year. The models are trained on snapshots
from all prior years, whose outcomes are known, and then score the snapshot for the target year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, least, lit, log, log1p

from almoner.functions.giving import DAYS_PER_YEAR, money_sum
from almoner.operators.regression import fit_model, predict
from almoner.plans.crm.gifts import donor_gifts
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Warehouse

LAPSE_MODEL_TABLE = "models.donor_lapse"
VALUE_MODEL_TABLE = "models.donor_value"

# Cap the training label at this multiple of the donor's average annual giving so one outlier cannot skew the model.
MAX_GROWTH = 20

# Giving more often than weekly adds no signal about a donor; it indicates a pooled or anonymous contact.
MAX_YEARLY_GIFTS = 52

# Inactivity beyond this many years does not further reduce the probability of giving.
MAX_INACTIVE_YEARS = 10

# Pooled contacts are best predicted by their prior-year giving. At this gift count, it and the model get equal weight.
HALF_CREDIBILITY_GIFT_COUNT = 200


def donor_snapshots(opportunities: DataFrame, year: int) -> DataFrame:
    """Return each donor's prior history and actual giving for ``year`` and for every earlier year with gifts."""
    yearly_totals = materialize(
        donor_gifts(opportunities)
        .groupBy("contact_id", F.year("close_date").alias("gift_year"))
        .agg(
            count("*").alias("gifts"),
            money_sum("amount").alias("amount"),
            F.max("close_date").alias("last"),
        )
    )
    prior_years = (
        yearly_totals.filter(col("gift_year") < year)
        .select("gift_year")
        .distinct()
        .collect()
    )
    exploded = yearly_totals.withColumn(
        "year", explode(lit([*(row.gift_year for row in prior_years), year]))
    )
    history_filter = "FILTER (WHERE gift_year < year)"
    last_year_filter = "FILTER (WHERE gift_year = year - 1)"
    snapshots = (
        exploded.filter("gift_year <= year")
        .groupBy("contact_id", "year")
        .agg(
            expr(f"count(*) {history_filter} AS active_years"),
            expr("year - min(gift_year) AS years_known"),
            expr(f"sum(gifts) {history_filter} AS gifts"),
            expr(f"double(sum(greatest(amount, 0)) {history_filter}) AS amount"),
            expr(f"coalesce(sum(gifts) {last_year_filter}, 0) AS recent_gifts"),
            expr(
                f"double(coalesce(sum(greatest(amount, 0)) {last_year_filter}, 0)) AS recent_amount"
            ),
            expr(
                f"datediff(make_date(year, 1, 1), max(last) {history_filter}) AS silent_days"
            ),
            expr("any(gift_year = year) AS gave"),
            money_sum(expr("if(gift_year = year, amount, 0)")).alias("actual_amount"),
        )
    )
    return snapshots.filter("active_years > 0")


def score_lapse_risk(
    warehouse: Warehouse, opportunities: DataFrame, year: int
) -> DataFrame:
    """Fit and save a model, then predict the probability that each previous-year donor does not give in ``year``."""
    snapshots = materialize(
        donor_snapshots(opportunities, year).filter("recent_gifts > 0")
    )
    features, lapsed = _features(), ~col("gave")
    model = fit_model(snapshots.filter(f"year < {year}"), features, lapsed, "binomial")
    score = predict(warehouse.replace(LAPSE_MODEL_TABLE, model), features)
    return snapshots.filter(f"year = {year}").select(
        "contact_id", lapsed.alias("lapsed"), score.alias("score")
    )


def forecast_donor_value(
    warehouse: Warehouse, opportunities: DataFrame, year: int
) -> DataFrame:
    """Fit and save a model, then predict each existing donor's giving in ``year``.

    The label is normalized by the donor's average giving per active year, so small and large donors have equal weight.
    """
    snapshots = materialize(donor_snapshots(opportunities, year))
    features = _features()
    avg_annual_amount = expr("amount / active_years")
    growth = least(
        expr("double(greatest(actual_amount, 0))") / avg_annual_amount, lit(MAX_GROWTH)
    )
    model = fit_model(
        snapshots.filter(f"year < {year} AND amount > 0"), features, growth, "poisson"
    )
    model_estimate = avg_annual_amount * predict(
        warehouse.replace(VALUE_MODEL_TABLE, model), features
    )
    credibility = col("recent_gifts") / (
        col("recent_gifts") + HALF_CREDIBILITY_GIFT_COUNT
    )
    prediction = credibility * col("recent_amount") + (1 - credibility) * model_estimate
    target_snapshots = snapshots.filter(f"year = {year}")
    return target_snapshots.select(
        "contact_id", "actual_amount", prediction.alias("predicted_amount")
    )


def _features() -> dict[str, Column]:
    return {
        "log_silent_days": log1p("silent_days"),
        "silent_years": expr(
            f"least(silent_days / {DAYS_PER_YEAR}D, {MAX_INACTIVE_YEARS})"
        ),
        "gave_last_month": expr("silent_days <= 31"),
        "gave_last_year": expr("recent_gifts > 0"),
        "recent_gifts": expr(f"log1p(least(recent_gifts, {MAX_YEARLY_GIFTS}))"),
        "stopped_regular_giving": expr(
            "gifts >= 4 * active_years AND silent_days > 62"
        ),
        "active_years": log("active_years"),
        "share_of_years_active": expr("active_years / years_known"),
        "share_given_last_year": expr("recent_amount / (amount + 1)"),
        "gift_size": expr("log1p(amount / gifts)"),
    }
