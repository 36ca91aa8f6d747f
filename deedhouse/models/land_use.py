"""Classify a parcel's land use from its legal description using naive Bayes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    log,
    log1p,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    trim,
    upper,
    when,
)

from deedhouse.functions.values import empty_to_null
from deedhouse.operators.grouping import first_per_key, join_groups
from deedhouse.sources.folders import materialize

# Additive smoothing for term counts and per-class totals, so an unseen term never gives a class zero probability.
_TERM_PRIOR = 0.1
_TOTAL_PRIOR = 20.0
# Added to every description so that every class is scored, even if all the words are unseen.
_BIAS_TERM = "*"
# Parcels with the same values in these columns get the same prediction.
_CASE_COLUMNS = ["wording", "label"]


def predict_land_use(parcels: DataFrame) -> DataFrame:
    """Return the stored type and `predicted_type` of each parcel with a description, for imputation and validation.

    Predictions are leave-one-out: the model is a table of counts, so each parcel's own contribution is subtracted
    before it is scored.
    """
    documents = parcels.filter(col("legal_description") != "").select(
        "id",
        "land_use_type",
        _normalize_description(col("legal_description")).alias("wording"),
        empty_to_null(col("land_use_type")).alias("label"),
    )
    terms = materialize(_extract_terms(documents.groupBy(*_CASE_COLUMNS).count()))
    best_candidates = first_per_key(
        _score_candidates(terms), _CASE_COLUMNS, [-col("score"), "candidate"]
    )
    predictions = join_groups(documents, best_candidates, _CASE_COLUMNS, "left")
    return predictions.select(
        "id", "land_use_type", col("candidate").alias("predicted_type")
    )


def _normalize_description(description: Column) -> Column:
    """Uppercase, strip punctuation and replace numbers (sizes and lot numbers) with 0 to reduce cardinality."""
    masked = regexp_replace(upper(description), r"\p{N}++", "0")
    return trim(regexp_replace(masked, r"[^\p{L}0]++", " "))


def _extract_terms(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct `term`: unigrams, bigrams and the bias term."""
    bigrams = regexp_extract_all("wording", lit(r"(?<!\S)(?=(\S++ \S++))"), 1)
    tokenized = documents.withColumn(
        "terms", array_distinct(concat(split("wording", " "), bigrams))
    )
    with_counts = tokenized.withColumn("n_terms", size("terms"))
    return with_counts.withColumn(
        "term", explode(array_append("terms", _BIAS_TERM))
    ).drop("terms")


def _score_candidates(terms: DataFrame) -> DataFrame:
    """Compute the unnormalized log-probability `score` of each `candidate` class for each document."""
    term_counts = (
        terms.dropna(subset="label")
        .groupBy("term", col("label").alias("candidate"))
        .agg(
            F.sum("count").alias("n_parcels"),
            F.sum(col("count") * col("n_terms")).alias("n_their_terms"),
        )
    )
    self_count = col("label").eqNullSafe(col("candidate")).cast("int")
    n_other_parcels = col("n_parcels") - self_count
    n_other_terms = col("n_their_terms") - self_count * col("n_terms")

    is_bias_term = col("term") == _BIAS_TERM
    all_unseen_score = log(n_other_parcels) - col("n_terms") * log(
        n_other_terms + _TOTAL_PRIOR
    )
    baseline_score = F.max(when(is_bias_term & (n_other_parcels > 0), all_unseen_score))
    term_score = F.sum(
        when(is_bias_term, 0.0).otherwise(log1p(n_other_parcels / _TERM_PRIOR))
    )
    return (
        join_groups(terms, term_counts, ["term"])
        .groupBy(*_CASE_COLUMNS, "candidate")
        .agg(F.round(baseline_score + term_score, 9).alias("score"))
        .dropna(subset="score")
    )
