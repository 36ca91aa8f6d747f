"""Hedonic price model that estimates home value from location, building attributes and sale date."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    month,
    year,
)

from deedhouse.functions.parcels import year_built
from deedhouse.functions.values import to_decade
from deedhouse.models.traits import hash_features, traits
from deedhouse.operators.facts import (
    filter_valid_area,
    filter_priced,
    get_max_daily_amounts,
)
from deedhouse.sources.folders import materialize

_CATEGORICAL_COLUMNS = (
    "municipality",
    "land_use_subtype",
    "style",
    "grade",
    "physical_condition",
    "bed_rooms",
    "full_baths",
)
_RIDGE_PENALTY = 0.002
# A sale with this log-price residual in the first fit gets a weight of 0.25 in the second.
_OUTLIER_SCALE = 0.4
# Maximum margin by which a prediction may exceed the highest training price, on a log scale.
_HEADROOM = 1.0


def value_homes(
    facts: DataFrame, parcels: DataFrame, details: DataFrame, cut_off: date
) -> DataFrame:
    """Train on priced home sales before `cut_off` and score all home sales on or after it, including nominal ones.

    The model is a linear regression on log price. `predicted_amount` is null only when there is no
    training data.
    """
    homes = (
        filter_valid_area(details)
        .join(parcels, "id")
        .select("id", "area", "year_built_effective_year", *_CATEGORICAL_COLUMNS)
    )
    sales = materialize(get_max_daily_amounts(facts).join(homes, "id"))
    training = (
        filter_priced(sales)
        .filter(col("sales_date") < cut_off)
        .withColumn("label", log("sales_amount"))
    )
    holdout = sales.filter(col("sales_date") >= cut_off)
    output_columns = ["id", "sales_date", "sales_amount"]

    last_year, min_label, max_label = training.agg(
        F.max(year("sales_date")), F.min("label"), F.max("label")
    ).first()
    if last_year is None:
        return holdout.select(
            *output_columns, lit(None).cast("double").alias("predicted_amount")
        )
    training = _add_features(training, cut_off, last_year)
    holdout = _add_features(holdout, cut_off, last_year)
    # Drop zero-variance features, whose coefficients would be zero anyway.
    selector = VarianceThresholdSelector(
        featuresCol="trait_vector", outputCol="varying_traits"
    )
    assembler = VectorAssembler(
        inputCols=["varying_traits", "log_area", "years"], outputCol="features"
    )
    feature_pipeline = Pipeline(stages=[selector, assembler]).fit(
        hash_features(training)
    )

    model = _fit_robust_regression(feature_pipeline.transform(hash_features(training)))
    predictions = model.transform(feature_pipeline.transform(hash_features(holdout)))
    clipped_prediction = least(
        greatest("prediction", lit(min_label)), lit(max_label + _HEADROOM)
    )
    return predictions.select(
        *output_columns, F.round(exp(clipped_prediction), 2).alias("predicted_amount")
    )


def _add_features(sales: DataFrame, cut_off: date, last_year: int) -> DataFrame:
    """Add model features, including a linear time trend and year effects. Years after `last_year` reuse its effect."""
    return sales.withColumns(
        {
            "log_area": log("area"),
            "years": datediff("sales_date", lit(cut_off)) / 365.25,
            "traits": traits(
                **{name: col(name) for name in _CATEGORICAL_COLUMNS},
                built=to_decade(year_built(col("year_built_effective_year"))),
                year=least(year("sales_date"), lit(last_year)),
                month=month("sales_date"),
            ),
        }
    )


def _fit_robust_regression(training: DataFrame) -> LinearRegressionModel:
    """Fit a regression, then refit it, downweighting outliers such as data entry errors and multi-parcel sales."""
    regression = LinearRegression(solver="l-bfgs", regParam=_RIDGE_PENALTY, tol=1e-4)
    initial_predictions = regression.fit(training).transform(training)
    scaled_residual = (col("label") - col("prediction")) / _OUTLIER_SCALE
    weighted = initial_predictions.select(
        "features",
        "label",
        F.pow(1 + scaled_residual * scaled_residual, -2).alias("weight"),
    )
    return regression.setWeightCol("weight").fit(weighted)
