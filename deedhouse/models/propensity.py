"""Predict the probability that a parcel is resold within a given horizon."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    lead,
    least,
    lit,
    row_number,
    size,
)

from deedhouse.functions.owners import build_name_key, owner_kind
from deedhouse.models.traits import hash_features, traits
from deedhouse.operators.facts import get_deeds, parcel_date_window
from deedhouse.sources.folders import materialize, scratch_path

_N_TRAINING_CUT_OFFS = 4
_RIDGE_PENALTY = 0.01
_DEFAULT_PROBABILITY = 0.5


def predict_resale_probabilities(
    facts: DataFrame,
    parcels: DataFrame,
    details: DataFrame,
    cut_off: date,
    horizon_years: int = 2,
) -> DataFrame:
    """Return the probability of resale within the horizon, and the actual outcome, for each parcel sold by `cut_off`.

    A logistic regression is trained on parcel snapshots from one to four horizons earlier. All training labels were
    known by the cut-off, so later facts do not leak into the predictions.
    """
    parcel_details = parcels.join(details.select("id", "style"), "id", "left")
    snapshots = _build_ownership_snapshots(facts, cut_off, horizon_years).join(
        parcel_details, "id"
    )
    features = traits(
        **{
            name: col(name)
            for name in ("land_use_type", "land_use_subtype", "style", "owner_kind")
        },
        held=least(floor(datediff("as_of", "sales_date") / (3 * 365)), lit(7)),
        deeds=least("deed_no", lit(8)),
        nominal=col("sales_amount").isNull(),
    )
    examples = materialize(
        snapshots.select(
            "id",
            col("sales_date").alias("last_sale_date"),
            "was_sold",
            "as_of",
            features.alias("traits"),
        )
    )
    current = examples.filter(col("as_of") == cut_off)
    historical = examples.filter(col("as_of") < cut_off)
    output_columns = ["id", "last_sale_date", "was_sold"]

    training = materialize(
        historical.groupBy(
            "traits", col("was_sold").cast("double").alias("label")
        ).count()
    )
    if training.select("label").distinct().count() < 2:
        fallback_probability = coalesce(
            training.agg(F.max("label")).scalar(), lit(_DEFAULT_PROBABILITY)
        )
        return current.select(
            *output_columns, fallback_probability.alias("sale_probability")
        )
    regression = LogisticRegression(
        featuresCol="trait_vector", weightCol="count", regParam=_RIDGE_PENALTY
    )
    # Save and reload the model to drop its training summary, which would serialize the session to every task.
    regression.fit(hash_features(training)).save(
        model_path := scratch_path(facts.sparkSession, "model")
    )
    predictions = LogisticRegressionModel.load(model_path).transform(
        hash_features(current)
    )
    return predictions.select(
        *output_columns,
        F.round(vector_to_array(col("probability"))[1], 6).alias("sale_probability"),
    )


def _build_ownership_snapshots(
    facts: DataFrame, cut_off: date, horizon_years: int
) -> DataFrame:
    """Return each parcel's active deed at each cut-off (`as_of`), and whether it was resold within the horizon."""
    horizon_months = 12 * horizon_years
    ownership_periods = get_deeds(facts).withColumns(
        {
            "deed_no": row_number().over(parcel_date_window()),
            "next_date": lead("sales_date").over(parcel_date_window()),
        }
    )
    cut_offs = array(
        *[
            add_months(lit(cut_off), -horizon_months * lag)
            for lag in range(_N_TRAINING_CUT_OFFS + 1)
        ]
    )
    end_date = coalesce("next_date", lit(date.max))
    active_cut_offs = F.filter(
        cut_offs, lambda as_of: (col("sales_date") <= as_of) & (as_of < end_date)
    )
    active_deeds = ownership_periods.withColumn("cut_offs", active_cut_offs).filter(
        size("cut_offs") > 0
    )
    with_owner_kind = active_deeds.withColumn(
        "key", build_name_key(col("owner_name"))
    ).withColumn("owner_kind", owner_kind(col("key")))
    snapshots = with_owner_kind.withColumn("as_of", explode("cut_offs"))
    return snapshots.withColumn(
        "was_sold", end_date <= add_months("as_of", horizon_months)
    )
