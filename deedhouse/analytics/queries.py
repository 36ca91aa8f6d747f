"""Entry points that run the market reports against the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedhouse.analytics import (
    comparables,
    housing,
    ownership,
    price_index,
    prices,
    resales,
    sketches,
    volumes,
)
from deedhouse.analytics.cycles import find_downturns
from deedhouse.analytics.investors import compute_investor_flows
from deedhouse.analytics.qualification import qualify_sales
from deedhouse.analytics.revaluation import revalue_parcels
from deedhouse.schemas import (
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    RESIDENTIAL_DETAILS,
    SALES_UPLOAD,
)
from deedhouse.sources.tables import read_table, read_tables

# Default year range for the reports.
FIRST_YEAR = 1985
LAST_YEAR = 2024


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales volume and prices by municipality, land-use type and month."""
    return prices.compute_monthly_trend(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def yearly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare school districts by median home price and its year-over-year change."""
    return prices.compute_yearly_change(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def trailing_year_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 12-month home price statistics per municipality."""
    return prices.compute_trailing_prices(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def market_downturns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find home price downturns per municipality, with the peak, drawdown and recovery of each."""
    return find_downturns(trailing_year_prices(spark, data_dir))


def price_per_square_foot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per square foot by school district, building style and year."""
    return prices.compute_price_per_square_foot(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL, RESIDENTIAL_DETAILS)
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonality of sales volume and prices by calendar month."""
    return prices.compute_seasonality(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive residential streets for each municipality and decade."""
    return prices.rank_streets_by_price(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from the local median, which are likely data entry errors or non-market transactions."""
    return prices.find_price_outliers(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def sale_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sale as open-market or with the reason it was disqualified."""
    return qualify_sales(*read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market totals at the county, school district and municipality levels."""
    return volumes.compute_area_totals(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def parcel_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of parcels sold by municipality and year."""
    return volumes.turnover(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL), FIRST_YEAR, LAST_YEAR
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar sales in the year preceding each home sale."""
    return comparables.find_comparable_sales(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL, RESIDENTIAL_DETAILS)
    )


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale with the parcel's next sale and compute the holding period and gain."""
    return resales.build_resale_pairs(read_table(spark, data_dir, FACT_SALES))


def quick_resale_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of purchases resold within a year and their median gain."""
    return resales.compute_flip_rates(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def holding_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate holding-period survival curves by land-use subtype."""
    return resales.estimate_holding_survival(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL), date(LAST_YEAR, 12, 31)
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly repeat-sales price index per school district."""
    return price_index.compute_district_index(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def parcel_revaluation(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Adjust each parcel's latest price to `year` using its district index, falling back to the county index."""
    return revalue_parcels(*read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL), year)


def parcel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one denormalized row per parcel with its building details, owner and latest price."""
    return ownership.build_parcel_profiles(
        *read_tables(spark, data_dir, DIM_PARCEL, RESIDENTIAL_DETAILS, FACT_SALES)
    )


def ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each parcel's ownership history, with the owner, date range and previous owner of each period."""
    return ownership.build_ownership_periods(read_table(spark, data_dir, FACT_SALES))


def year_end_top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty owners with the most parcels at the end of each year."""
    return ownership.rank_top_owners(
        read_table(spark, data_dir, FACT_SALES), FIRST_YEAR, LAST_YEAR
    )


def investor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the homes bought, sold and held by companies, by municipality and year."""
    return compute_investor_flows(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL), FIRST_YEAR, LAST_YEAR
    )


def package_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-parcel deals that record the full price on each parcel, and allocate the price across the parcels."""
    return ownership.allocate_package_deal_prices(
        read_table(spark, data_dir, FACT_SALES)
    )


def housing_stock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the housing stock by municipality and construction decade."""
    return housing.summarize_housing_stock_by_decade(
        *read_tables(spark, data_dir, DIM_PARCEL, RESIDENTIAL_DETAILS)
    )


def homestead_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute owner occupancy per municipality from the homestead fields of the site pages."""
    return housing.compute_owner_occupancy(read_table(spark, data_dir, CAPTURED_PAGES))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles for each municipality and year."""
    return sketches.estimate_price_quantiles(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per municipality and for the county."""
    return sketches.estimate_distinct_buyers(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PARCEL)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter parcels and buyers in the staged sales that would distort trends."""
    return sketches.find_frequent_keys(read_table(spark, data_dir, SALES_UPLOAD))
