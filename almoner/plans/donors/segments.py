"""Donor segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from almoner.plans.crm.gifts import gifts_to_date
from almoner.plans.donors.standing import recency_frequency_amount
from almoner.session import run_concurrently
from almoner.sources.scratch import cached, materialize
from almoner.sources.tables import literal_table
from almoner.sources.warehouse import Warehouse

MODEL_TABLE = "models.donor_segments"
MODEL_SCHEMA = (
    "segment int, centre array<double>, mean array<double>, scale array<double>"
)
MEASURES = ("days_since_last_gift", "gift_count", "total_amount")
SEGMENT_COUNT = 5
RANDOM_STARTS = 3

# Training stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def segment_donors(
    warehouse: Warehouse, opportunities: DataFrame, as_of: date
) -> DataFrame:
    """Fit and store a segmentation model for donors with positive gifts, then assign each donor to a segment."""
    gifts = gifts_to_date(opportunities, as_of).filter("amount > 0")
    donors = materialize(recency_frequency_amount(gifts, as_of))
    model = warehouse.replace(MODEL_TABLE, fit_segments(donors))
    return donors.withColumn("segment", nearest_segment(model))


def fit_segments(donors: DataFrame, k: int = SEGMENT_COUNT) -> DataFrame:
    """Fit k-means on log-transformed, standardised RFM features. Segments are numbered by ascending amount.

    Each row holds a segment's centroid, plus the mean and scale used to standardise the features.
    """
    log_features = [log1p(measure) for measure in MEASURES]
    donor_count, means, stddevs = donors.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    rows = []
    if donor_count:
        scales = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
        features = donors.select(
            array_to_vector(array(*_standardized_features(means, scales))).alias(
                "features"
            )
        )
        for segment, centroid in enumerate(
            sorted(_fit_best_centroids(features, k), key=lambda centroid: centroid[-1])
        ):
            rows.append(
                {"segment": segment, "centre": centroid, "mean": means, "scale": scales}
            )
    return literal_table(donors.sparkSession, rows, MODEL_SCHEMA)


def nearest_segment(model: DataFrame) -> Column:
    """Build an expression that assigns a donor to the segment with the nearest centroid."""
    segments = model.collect()
    if not segments:
        return lit(0)
    features = _standardized_features(segments[0].mean, segments[0].scale)

    def squared_distance_to(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid)
        ).alias("distance")

    distances = (
        struct(squared_distance_to(row.centre), lit(row.segment).alias("segment"))
        for row in segments
    )
    return array_min(array(*distances))["segment"]


def _fit_best_centroids(features: DataFrame, k: int) -> list[list[float]]:
    """Return the lowest-cost centroids across several seeds, since a single run can waste a cluster on one outlier."""
    estimators = (
        KMeans(k=k, seed=seed, maxIter=50, tol=CONVERGENCE_TOLERANCE)
        for seed in range(RANDOM_STARTS)
    )
    with cached(features):
        models = run_concurrently(
            features.sparkSession,
            *(partial(kmeans.fit, features) for kmeans in estimators)
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _standardized_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (log1p(measure) - mean) * scale
        for measure, mean, scale in zip(MEASURES, means, scales)
    ]
