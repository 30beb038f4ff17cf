"""Impute missing proficiency levels from colleagues with similar profiles.

Each person's level in a skill is regressed on everyone else's. These ridge regressions have a closed-form solution
in the person-by-person correlation matrix (Steck, 2019), which takes one pass over the skills and whose size depends
only on the number of people. Unlike alternating least squares, this never collects a person's cells in a single task.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    length,
    lit,
    stddev_pop,
    when,
    zip_with,
)

from almoner.functions.text import quoted
from almoner.plans.skills.sheets import TOP_LEVEL
from almoner.sources.scratch import materialize
from almoner.sources.tables import literal_array

# Hold out one in N skill-person pairs from training, so that estimates can be validated against known levels.
HOLD_OUT_EVERY = 10
RIDGE_PENALTY = 0.5


def estimate_levels(sheet: DataFrame) -> DataFrame:
    """Return the ``known_level`` and model ``estimate`` for every missing or held-out skill-person pair."""
    people = sheet.columns[1:]
    person_names = literal_array(people, "string")
    max_level_exprs = (
        f"max(if({column} BETWEEN 0 AND {TOP_LEVEL}, {column}, NULL))"
        for column in map(quoted, people)
    )
    skills = materialize(
        sheet.filter("skill IS NOT NULL")
        .groupBy("skill")
        .agg(
            expr(f"array({', '.join(max_level_exprs)})")
            .cast("array<int>")
            .alias("known")
        )
        .withColumn("visible", zip_with("known", person_names, _mask_held_out))
    )
    means, weights = _fit(skills, len(people))

    pairs = skills.withColumn("deviations", _deviations(means))
    pairs = pairs.selectExpr("*", "posexplode(visible) AS (position, level)").filter(
        "level IS NULL"
    )
    position = col("position")
    person_mean = literal_array(means.tolist(), "double")[position]
    person_weights = literal_array(weights.tolist(), "array<double>")[position]
    terms = zip_with(
        "deviations", person_weights, lambda deviation, weight: deviation * weight
    )
    estimate = aggregate(terms, person_mean, lambda acc, term: acc + term)
    return pairs.select(
        "skill",
        person_names[position].alias("person"),
        col("known")[position].alias("known_level"),
        least(greatest(estimate, lit(0.0)), lit(TOP_LEVEL)).alias("estimate"),
    )


def _mask_held_out(level: Column, person: Column) -> Column:
    return when((length("skill") + length(person)) % HOLD_OUT_EVERY != 0, level)


def _deviations(means: np.ndarray) -> Column:
    """Mean-centre each person's level, using 0 for missing or held-out levels."""
    person_means = literal_array(means.tolist(), "double")
    return zip_with(
        "visible", person_means, lambda level, mean: coalesce(level - mean, lit(0.0))
    )


def _fit(skills: DataFrame, num_people: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return each person's mean level and regression weights on their colleagues' deviations."""
    cells = skills.selectExpr("posexplode(visible) AS (position, level)")
    summary = cells.groupBy("position").agg(
        avg("level").alias("mean"),
        stddev_pop("level").alias("spread"),
        expr("count(level) / count(*) AS coverage"),
    )
    statistics = np.zeros((num_people, 3))
    for position, *values in summary.fillna(0.0).collect():
        statistics[position] = values
    means, stddevs, coverage = statistics.T
    has_variance = stddevs > 0
    if has_variance.sum() < 2:
        return means, np.zeros((num_people, num_people))

    vectors = skills.select(array_to_vector(_deviations(means)).alias("deviations"))
    correlation = np.nan_to_num(
        Correlation.corr(vectors, "deviations").first()[0].toArray()
    )
    precision = np.linalg.inv(correlation + RIDGE_PENALTY * np.eye(num_people))
    standardised_weights = np.eye(num_people) - precision / np.diag(precision)[:, None]
    # Missing values were zero-filled for the correlations, which scaled each standard deviation by sqrt(coverage).
    sqrt_coverage = np.sqrt(np.where(has_variance, coverage, 1))
    output_scale = stddevs / sqrt_coverage
    input_scale = has_variance / np.where(has_variance, stddevs * sqrt_coverage, 1)
    return means, standardised_weights * np.outer(output_scale, input_scale)
