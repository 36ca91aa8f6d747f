"""Segment homes using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log

from deedhouse.functions.parcels import year_built
from deedhouse.operators.facts import filter_valid_area
from deedhouse.session import run_concurrently
from deedhouse.sources.folders import materialize

_FEATURE_COLUMNS = ("area", "year_built", "bed_rooms", "full_baths")


def segment_homes(
    details: DataFrame, n_segments: int = 6, n_init: int = 4
) -> DataFrame:
    """Assign a `segment` to every home with a known area, year built and room counts.

    Many homes have identical features, so clustering runs on distinct feature rows weighted by frequency. K-means
    can converge to a poor local optimum, so the lowest-cost model from `n_init` initializations is used.
    """
    construction_year = year_built(col("year_built_effective_year"))
    homes = (
        filter_valid_area(details)
        .withColumn("year_built", construction_year)
        .select("id", *_FEATURE_COLUMNS)
        .dropna()
    )
    feature_counts = materialize(homes.groupBy(*_FEATURE_COLUMNS).count())
    if feature_counts.isEmpty():
        return homes.withColumn("segment", lit(0))
    feature_vector = _standardize_features(
        feature_counts,
        [log("area"), *[col(name).cast("double") for name in _FEATURE_COLUMNS[1:]]],
    )
    # The block solver fails when there are fewer distinct points than segments.
    kmeans_params = {
        "k": n_segments,
        "weightCol": "count",
        "predictionCol": "segment",
        "tol": 0.01,
        "solver": "row",
    }
    training = feature_counts.withColumn("features", feature_vector)
    fit_jobs = [
        partial(KMeans(seed=seed, **kmeans_params).fit, training)
        for seed in range(n_init)
    ]
    best_model = min(
        run_concurrently(details.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(homes.withColumn("features", feature_vector)).drop(
        "features"
    )


def _standardize_features(feature_counts: DataFrame, features: list[Column]) -> Column:
    """Return a vector of features scaled to zero mean and unit variance over all homes. Constant features become 0."""

    def compute_weighted_means(values: list[Column]) -> list[float]:
        return list(
            feature_counts.agg(
                *[F.sum(value * col("count")) / F.sum("count") for value in values]
            ).first()
        )

    centred = [
        value - mean for value, mean in zip(features, compute_weighted_means(features))
    ]
    variances = compute_weighted_means([value * value for value in centred])
    scaled = [
        value / variance**0.5 if variance > 1e-18 else lit(0.0)
        for value, variance in zip(centred, variances)
    ]
    return array_to_vector(array(*scaled))
