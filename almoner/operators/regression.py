"""Generalised linear models, fitted with Spark ML and stored as tables of weights.

A model stored this way can be read and audited like any other table, and scoring with it is a plain column
expression.
"""

import math
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit

from almoner.sources.scratch import cached
from almoner.sources.tables import literal_table

INTERCEPT = "(intercept)"
MODEL_SCHEMA = "term string, weight double, family string"

# Ridge (L2) penalty, measured in pseudo-observations. It keeps small or degenerate samples solvable.
PRIOR_STRENGTH = 1.0


def fit_model(
    df: DataFrame, features: Mapping[str, Column], label: Column, family: str
) -> DataFrame:
    """Fit a ``binomial`` model of a probability or a ``poisson`` model of a non-negative mean.

    If the label is constant, return an intercept-only model that predicts its smoothed mean.
    """
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features.values()))
    )
    with cached(
        df.select(feature_vector.alias("features"), label.cast("double").alias("label"))
    ) as training_df:
        row_count, min_label, max_label = training_df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            mean = ((min_label or 0) * row_count + 0.5) / (row_count + 1)
            weights = {
                INTERCEPT: math.log(mean / (1 - mean) if family == "binomial" else mean)
            }
        else:
            estimator = GeneralizedLinearRegression(
                family=family, regParam=PRIOR_STRENGTH / row_count, tol=1e-3
            )
            model = estimator.fit(training_df)
            weights = {
                INTERCEPT: model.intercept,
                **dict(zip(features, model.coefficients.tolist())),
            }
    terms = [
        {"term": term, "weight": weight, "family": family}
        for term, weight in weights.items()
    ]
    return literal_table(df.sparkSession, terms, MODEL_SCHEMA)


def predict(model: DataFrame, features: Mapping[str, Column]) -> Column:
    """Build a column expression for the probability or mean predicted by a model from ``fit_model``."""
    terms = sorted(model.collect())
    values = {INTERCEPT: lit(1.0), **features}
    linear_predictor = sum(
        values[term.term].cast("double") * term.weight for term in terms
    )
    return (
        1 / (1 + exp(-linear_predictor))
        if terms[0].family == "binomial"
        else exp(linear_predictor)
    )
