"""Train and apply models on the tables in a data directory. Cut-off dates hold out recent years for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedhouse.models.forecast import forecast_volumes
from deedhouse.models.land_use import predict_land_use
from deedhouse.models.propensity import predict_resale_probabilities
from deedhouse.models.segments import segment_homes
from deedhouse.models.valuation import value_homes
from deedhouse.schemas import DIM_PARCEL, FACT_SALES, RESIDENTIAL_DETAILS
from deedhouse.sources.tables import read_table, read_tables


def home_price_model(
    spark: SparkSession, data_dir: str, cut_off: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the price of each home sale on or after the cut-off, training on earlier sales."""
    return value_homes(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL, RESIDENTIAL_DETAILS),
        cut_off
    )


def home_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster homes into six segments by size, age and room counts."""
    return segment_homes(read_table(spark, data_dir, RESIDENTIAL_DETAILS))


def resale_propensity(
    spark: SparkSession, data_dir: str, cut_off: date = date(2022, 12, 31)
) -> DataFrame:
    """Predict each parcel's probability of resale in the two years after the cut-off."""
    return predict_resale_probabilities(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL, RESIDENTIAL_DETAILS),
        cut_off
    )


def land_use_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each parcel's land-use type from its legal description."""
    return predict_land_use(read_table(spark, data_dir, DIM_PARCEL))


def sales_volume_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast monthly sales counts per municipality for `year` using only prior years."""
    return forecast_volumes(*read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL), year)
