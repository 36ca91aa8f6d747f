"""Model tests: holdout accuracy, data leakage, and valid output for edge-case or sparse data."""

import math
from datetime import date
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, month, when

from deedhouse.models import queries
from deedhouse.models.forecast import forecast_volumes
from deedhouse.models.land_use import predict_land_use
from deedhouse.models.propensity import predict_resale_probabilities
from deedhouse.models.segments import segment_homes
from deedhouse.models.valuation import value_homes
from deedhouse.operators.facts import filter_valid_area, filter_priced
from deedhouse.schemas import DIM_PARCEL, FACT_SALES, RESIDENTIAL_DETAILS
from deedhouse.sources.tables import read_tables

HOME = {
    "base_area": "1,000",
    "year_built_effective_year": "1950 /",
    "bed_rooms": 3,
    "full_baths": 1,
}


@pytest.fixture(scope="module")
def county(spark, medium_dir):
    return read_tables(spark, medium_dir, FACT_SALES, DIM_PARCEL, RESIDENTIAL_DETAILS)


def index_by_key(rows, n_key_columns):
    return {row[:n_key_columns]: row[-1] for row in rows}


def test_valuations_beat_prior_year_median_without_target_leakage(county):
    facts, parcels, details = county
    cutoff = date(2023, 1, 1)
    predictions = value_homes(facts, parcels, details, cutoff).collect()
    last_year = (
        filter_priced(facts)
        .join(filter_valid_area(details), "id")
        .filter("year(sales_date) = 2022")
        .collect()
    )
    median_price = float(median(row.sales_amount for row in last_year))
    price_pairs = [
        (float(row.sales_amount), row.predicted_amount)
        for row in predictions
        if (row.sales_amount or 0) > 0
    ]
    assert len(price_pairs) >= 100
    naive_error = median(abs(median_price / actual - 1) for actual, _ in price_pairs)
    assert (
        median(abs(predicted / actual - 1) for actual, predicted in price_pairs)
        < 0.5 * naive_error
    )

    masked_amount = when(col("sales_date") >= cutoff, 7).otherwise(col("sales_amount"))
    masked_facts = facts.withColumn("sales_amount", masked_amount)
    assert index_by_key(
        value_homes(masked_facts, parcels, details, cutoff).collect(), 2
    ) == index_by_key(predictions, 2)


def test_valuation_learns_rare_categories_in_high_cardinality_feature(frame):
    prices = {n: 100_000 if n % 2 else 150_000 for n in range(3000)}
    sale_dates = [date(2020, 6, 1), date(2021, 6, 1), date(2023, 6, 1)]
    facts = [
        {"id": n, "sales_date": day, "sales_amount": Decimal(prices[n])}
        for n in prices
        for day in sale_dates
    ]
    parcels = frame(
        DIM_PARCEL, [{"id": n, "municipality": f"Place {n}"} for n in prices]
    )
    details = frame(RESIDENTIAL_DETAILS, [{"id": n, **HOME} for n in prices])
    predictions = value_homes(
        frame(FACT_SALES, facts), parcels, details, date(2023, 1, 1)
    ).collect()
    assert (
        np.mean(
            [
                abs(row.predicted_amount / prices[row.id] - 1) < 0.05
                for row in predictions
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("earlier_amount", "expected"), [(None, None), (Decimal(500), 500)]
)
def test_valuation_with_zero_or_one_training_sale(frame, earlier_amount, expected):
    earlier_sale = {
        "id": 1,
        "sales_date": date(2020, 1, 1),
        "sales_amount": earlier_amount,
    }
    facts = [earlier_sale, {"id": 2, "sales_date": date.max}]
    parcels = frame(DIM_PARCEL, [{"id": 1}, {"id": 2, "municipality": "Unseen"}])
    details = frame(
        RESIDENTIAL_DETAILS, [{"id": 1, **HOME}, {"id": 2, "base_area": "999999999"}]
    )
    predictions = value_homes(
        frame(FACT_SALES, facts), parcels, details, date(2023, 1, 1)
    )
    assert [row.predicted_amount for row in predictions.collect()] == [expected]


def test_segments_explain_most_of_the_variance(spark, medium_dir):
    homes = np.array(
        queries.home_segments(spark, medium_dir).drop("id").collect(), dtype=float
    )
    points, segments = (
        np.column_stack([np.log(homes[:, 0]), homes[:, 1:4]]),
        homes[:, 4],
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(6))
    within_cluster_sse = sum(
        ((points[segments == n] - points[segments == n].mean(axis=0)) ** 2).sum()
        for n in range(6)
    )
    assert within_cluster_sse <= 0.45 * (points**2).sum()


def test_identical_homes_share_a_segment(frame):
    details = frame(
        RESIDENTIAL_DETAILS,
        [{"id": n, **HOME} for n in range(3)] + [{"id": 9, **HOME, "bed_rooms": None}],
    )
    assert [tuple(row[1:]) for row in segment_homes(details).collect()] == [
        (1000, 1950, 3, 1, 0)
    ] * 3


def test_resale_probabilities_meet_auc_and_calibration_thresholds_without_leakage(
    county,
):
    facts, parcels, details = county
    cutoff = date(2022, 12, 31)
    rows = predict_resale_probabilities(facts, parcels, details, cutoff).collect()
    probabilities = np.array([row.sale_probability for row in rows])
    was_sold = np.array([row.was_sold for row in rows])
    assert (
        np.sign(probabilities[was_sold, None] - probabilities[~was_sold]).mean() + 1
    ) / 2 >= 0.55
    assert abs(probabilities.mean() - was_sold.mean()) <= 0.05

    rows_without_holdout = predict_resale_probabilities(
        facts.filter(col("sales_date") <= cutoff), parcels, details, cutoff
    ).collect()
    assert index_by_key(rows_without_holdout, 2) == index_by_key(rows, 2)
    assert not any(row.was_sold for row in rows_without_holdout)


def test_land_use_classifier_meets_accuracy_threshold(spark, medium_dir):
    labelled = [
        row
        for row in queries.land_use_classifier(spark, medium_dir).collect()
        if row.land_use_type
    ]
    assert sum(
        row.predicted_type == row.land_use_type for row in labelled
    ) >= 0.93 * len(labelled)


def test_land_use_predictions_have_no_label_leakage(frame):
    def predict(*samples):
        rows = [
            {"id": n, "land_use_type": label, "legal_description": text}
            for n, (label, text) in enumerate(samples)
        ]
        return [
            row.predicted_type
            for row in predict_land_use(frame(DIM_PARCEL, rows)).orderBy("id").collect()
        ]

    base_samples = [("R", "2 STY HSE")] * 3 + [("V", "VACANT GRD")] * 2
    edge_cases = [
        ("X", "LIGHTHOUSE"),
        (None, "vacant grd 5"),
        ("", "1 sty hse"),
        ("R", ""),
        ("R", None),
    ]
    *_, lighthouse_prediction, vacant_prediction, house_prediction = predict(
        *base_samples, *edge_cases
    )
    assert lighthouse_prediction in "RV"
    assert (vacant_prediction, house_prediction) == ("V", "R")
    assert predict(("R", "HSE"), (None, "?")) == [None, "R"]


def test_forecasts_beat_seasonal_naive_baseline_without_leakage(county):
    facts, parcels, _ = county
    rows = forecast_volumes(facts, parcels, 2024).collect()
    last_year = facts.filter("year(sales_date) = 2023").join(parcels, "id")
    counts = index_by_key(
        last_year.groupBy("municipality", month("sales_date")).count().collect(), 2
    )
    naive_error = sum(
        (counts.get((row.municipality, row.sale_month.month), 0) - row.actual_sales)
        ** 2
        for row in rows
    )
    assert (
        sum((row.forecast_sales - row.actual_sales) ** 2 for row in rows)
        <= 0.8 * naive_error
    )

    rows_without_holdout = forecast_volumes(
        facts.filter("year(sales_date) < 2024"), parcels, 2024
    ).collect()
    assert index_by_key(rows_without_holdout, 2) == pytest.approx(index_by_key(rows, 2))


@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (queries.home_price_model, lambda amount: 0 < amount < math.inf),
        (queries.home_segments, lambda segment: segment in range(6)),
        (queries.resale_propensity, lambda probability: 0 <= probability <= 1),
        (queries.land_use_classifier, lambda label: label in ("R", "r", "RR")),
        (queries.sales_volume_forecast, lambda n_sales: 0 <= n_sales < math.inf),
    ],
)
def test_predictions_for_edge_case_rows_are_valid(spark, odd_dir, query, is_sound):
    rows = query(spark, odd_dir).collect()
    assert rows and all(is_sound(row[-1]) for row in rows)


def test_resale_propensity_runs_in_non_serializable_session(spark, small_dir):
    """Using an Observation leaves state in the Spark session that Java cannot serialize."""
    session = spark.newSession()
    session.range(3).observe(Observation(), count("*")).collect()
    assert (
        queries.resale_propensity(session, small_dir)
        .filter("sale_probability BETWEEN 0 AND 1")
        .count()
    )
