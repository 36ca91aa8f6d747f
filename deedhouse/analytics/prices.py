"""Price levels and trends. All medians are exact, and a null municipality or district forms its own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    month,
    rank,
    row_number,
    sequence,
    struct,
    trunc,
    try_element_at,
    upper,
    when,
    year,
)

from deedhouse.functions.parcels import extract_street
from deedhouse.functions.values import to_decade
from deedhouse.operators.facts import (
    filter_residential,
    filter_valid_area,
    filter_priced,
)
from deedhouse.operators.grouping import join_groups
from deedhouse.operators.medians import summarize
from deedhouse.schemas import MONEY_TOTAL


def compute_monthly_trend(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Aggregate sales volume and prices by municipality, land-use type and month."""
    keys = ["municipality", "land_use_type", "sale_month"]
    amount = col("sales_amount")
    return summarize(
        get_priced_sales(facts, parcels), keys, amount, totals={"total": amount}
    ).select(
        *keys,
        col("n_values").alias("n_sales"),
        col("total").cast(MONEY_TOTAL).alias("total_amount"),
        col("minimum").alias("min_amount"),
        col("maximum").alias("max_amount"),
        _median_as("median_amount"),
    )


def compute_yearly_change(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Compute the median home price, year-over-year price ratio and price rank by school district and year."""
    medians = _compute_median_amounts(
        get_priced_sales(facts, filter_residential(parcels)),
        ["school_district", "sale_year"],
    )
    prior_year_window = (
        Window.partitionBy("school_district").orderBy("sale_year").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("sale_year").orderBy(desc("median_amount"))
    return medians.withColumn(
        "prior_median", F.max("median_amount").over(prior_year_window)
    ).withColumns(
        {
            "price_ratio": col("median_amount") / col("prior_median"),
            "price_rank": rank().over(rank_window),
        }
    )


def compute_trailing_prices(
    facts: DataFrame, parcels: DataFrame, months: int = 12
) -> DataFrame:
    """Compute rolling home price statistics per municipality, for every month from its first sale to its last."""
    keys = ["municipality", "month_no"]
    amount = col("sales_amount")
    month_no = year("sales_date") * 12 + month("sales_date") - 1
    sales = get_priced_sales(facts, filter_residential(parcels)).withColumn(
        "month_no", month_no
    )
    amount_counts = sales.groupBy(*keys, amount).count()
    trailing_stats = summarize(
        amount_counts,
        keys,
        amount,
        totals={"total": amount},
        weight="count",
        periods=months,
    )

    monthly_counts = amount_counts.groupBy(*keys).agg(F.sum("count").alias("n_month"))
    series = monthly_counts.groupBy("municipality").agg(
        sequence(F.min("month_no"), F.max("month_no")).alias("all_months"),
        map_from_entries(collect_list(struct("month_no", "n_month"))).alias("counts"),
    )
    month_spine = series.withColumn("month_no", explode("all_months")).select(
        *keys, coalesce(try_element_at("counts", "month_no"), lit(0)).alias("n_month")
    )
    return join_groups(month_spine, trailing_stats, keys, "left").select(
        "municipality",
        expr("make_date(month_no div 12, month_no % 12 + 1, 1)").alias("sale_month"),
        "n_month",
        coalesce("n_values", lit(0)).alias("n_trailing"),
        (col("total").cast("double") / col("n_values")).alias("trailing_mean"),
        _median_as("trailing_median"),
    )


def compute_price_per_square_foot(
    facts: DataFrame, parcels: DataFrame, details: DataFrame
) -> DataFrame:
    """Compute the median and area-weighted mean price per square foot by school district, building style and year."""
    keys = ["school_district", "style", "sale_year"]
    buildings = parcels.join(filter_valid_area(details), "id")
    sales = join_groups(filter_priced(facts), buildings, ["id"]).withColumn(
        "sale_year", year("sales_date")
    )
    totals = {"total_amount": col("sales_amount"), "total_area": col("area")}
    return summarize(
        sales, keys, col("sales_amount").cast("double") / col("area"), totals
    ).select(
        *keys,
        col("n_values").alias("n_sales"),
        _median_as("median_per_sqft"),
        (col("total_amount").cast("double") / col("total_area")).alias(
            "overall_per_sqft"
        ),
    )


def compute_seasonality(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Compute each calendar month's share of sales and relative price level, by land-use type.

    Prices are normalized by their yearly median so that the long-term trend is not mistaken for seasonality.
    """
    year_keys = ["land_use_type", "sale_year"]
    month_keys = ["land_use_type", "month_of_year"]
    sales = get_priced_sales(facts, parcels).withColumn(
        "month_of_year", month("sales_date")
    )
    amount_counts = sales.groupBy(*year_keys, "month_of_year", "sales_amount").count()
    yearly_medians = summarize(
        amount_counts, year_keys, col("sales_amount"), weight="count"
    ).select(*year_keys, _median_as("typical"))
    relative_price = col("sales_amount").cast("double") / col("typical")
    monthly_stats = summarize(
        join_groups(amount_counts, yearly_medians, year_keys),
        month_keys,
        relative_price,
        weight="count",
    )

    stats_map = map_from_entries(
        collect_list(struct("month_of_year", struct("n_values", "median")))
    )
    per_type = monthly_stats.groupBy("land_use_type").agg(
        F.sum("n_values").alias("n_type"), stats_map.alias("months")
    )
    month_entry = try_element_at("months", "month_of_year")
    n_sales = coalesce(month_entry.n_values, lit(0))
    return per_type.withColumn(
        "month_of_year", explode(sequence(lit(1), lit(12)))
    ).select(
        *month_keys,
        n_sales.alias("n_sales"),
        (n_sales / col("n_type")).alias("sales_share"),
        month_entry.median.alias("price_factor"),
    )


def rank_streets_by_price(
    facts: DataFrame, parcels: DataFrame, top_n: int = 10, min_sales: int = 3
) -> DataFrame:
    """Return the `top_n` residential streets by median price for each municipality and decade."""
    with_address = filter_residential(parcels).dropna(
        subset=["municipality", "property_address"]
    )
    with_street = with_address.withColumn(
        "street", upper(extract_street(col("property_address")))
    )
    sales = get_priced_sales(facts, with_street).withColumn(
        "decade", to_decade(col("sale_year"))
    )
    streets = _compute_median_amounts(
        sales, ["municipality", "decade", "street"]
    ).filter(col("n_sales") >= min_sales)
    rank_window = Window.partitionBy("municipality", "decade").orderBy(
        desc("median_amount"), "street"
    )
    ranked = streets.withColumn("street_rank", row_number().over(rank_window)).filter(
        col("street_rank") <= top_n
    )
    return ranked.select(
        "municipality", "decade", "street_rank", "street", "n_sales", "median_amount"
    )


def find_price_outliers(
    facts: DataFrame, parcels: DataFrame, factor: int = 3, min_peers: int = 5
) -> DataFrame:
    """Find sales more than `factor` times above or below the median for their municipality, land-use type and year."""
    peer_keys = ["municipality", "land_use_type", "sale_year"]
    amount = col("sales_amount")
    median = col("median")
    sales = get_priced_sales(facts, parcels)
    peer_stats = summarize(sales, peer_keys, amount).filter(
        col("n_values") >= min_peers
    )
    direction = when(amount > median * factor, "high").when(
        amount * factor < median, "low"
    )
    return (
        join_groups(sales, peer_stats, peer_keys)
        .filter(direction.isNotNull())
        .select(
            "id",
            "sales_date",
            amount,
            "municipality",
            "land_use_type",
            col("n_values").alias("n_peers"),
            _median_as("peer_median"),
            direction.alias("direction"),
        )
    )


def get_priced_sales(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Inner join priced facts to the given parcels and add `sale_year` and `sale_month` columns."""
    date_columns = {
        "sale_year": year("sales_date"),
        "sale_month": trunc("sales_date", "month"),
    }
    return filter_priced(facts).join(parcels, "id").withColumns(date_columns)


def _compute_median_amounts(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    summary = summarize(sales, keys, col("sales_amount"))
    return summary.select(
        *keys, col("n_values").alias("n_sales"), _median_as("median_amount")
    )


def _median_as(name: str) -> Column:
    return col("median").cast("double").alias(name)
