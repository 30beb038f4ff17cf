"""Forecast each station's bike availability from its daily seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, try_element_at

from almoner.functions.clock import EPOCH, SECONDS_PER_DAY, SECONDS_PER_HOUR
from almoner.operators.skew import salted_join
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Warehouse

MODEL_TABLE = "models.station_rhythm"

# Smoothing kernel weight of a reading in the two adjacent hours, relative to its own hour.
NEIGHBOUR_WEIGHT = 0.5


def fit_and_forecast(
    warehouse: Warehouse, readings: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on readings before ``cutoff_date``, save the model, and return predictions and actuals for the rest."""
    cutoff_seconds = (cutoff_date - EPOCH.date()).days * SECONDS_PER_DAY
    readings = materialize(readings)
    model = warehouse.replace(
        MODEL_TABLE,
        fit_hourly_profiles(readings.filter(f"last_reported < {cutoff_seconds}")),
    )
    forecast = predict_bikes(
        model, readings.filter(f"last_reported >= {cutoff_seconds}")
    )
    return forecast.withColumnRenamed("bikes", "actual_bikes")


def fit_hourly_profiles(readings: DataFrame) -> DataFrame:
    """Return one row per station with a kernel regression of bike count on hour of day, and the overall mean."""
    hourly_totals = readings.groupBy("station_id", _hour_of_day().alias("hour")).agg(
        F.sum("bikes").alias("bikes"), count("*").alias("readings")
    )
    kernel_expr = f"stack(3, -1, {NEIGHBOUR_WEIGHT}D, 0, 1D, 1, {NEIGHBOUR_WEIGHT}D) AS (shift, weight)"
    smoothed_totals = (
        hourly_totals.selectExpr("*", kernel_expr)
        .groupBy("station_id", expr("pmod(hour + shift, 24) AS hour"))
        .agg(
            expr("sum(bikes * weight) AS bikes"),
            expr("sum(readings * weight) AS readings"),
        )
    )
    return smoothed_totals.groupBy("station_id").agg(
        expr(
            "map_from_entries(collect_list(struct(hour, bikes / readings))) AS bikes_by_hour"
        ),
        expr("sum(bikes) / sum(readings) AS mean_bikes"),
    )


def predict_bikes(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_bikes`` for each ``station_id`` and ``last_reported``, dropping stations not in the model."""
    prediction = coalesce(try_element_at("bikes_by_hour", _hour_of_day()), "mean_bikes")
    joined_df = salted_join(df, model, ["station_id"])
    return joined_df.select(*df.columns, prediction.alias("predicted_bikes"))


def _hour_of_day() -> Column:
    return expr(f"int(pmod(last_reported, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})")
