"""Home price downturns and recoveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, months_between, struct, when

# With fewer sales, the median reflects the mix of homes sold more than the market.
MIN_TRAILING_SALES = 5


def find_downturns(
    trailing_prices: DataFrame, min_sales: int = MIN_TRAILING_SALES
) -> DataFrame:
    """Return one row per drawdown, however small, in each municipality's `compute_trailing_prices` median.

    A month that equals the running maximum also counts as a peak, and months with too few sales are skipped. The
    trough is the lowest month, the earliest on ties. A downturn that lasts to the end of the series has no recovery.
    """
    month_window = Window.partitionBy("municipality").orderBy("sale_month")
    month = col("sale_month")
    median = col("trailing_median")
    months = trailing_prices.filter(col("n_trailing") >= min_sales).withColumn(
        "peak_median", F.max(median).over(month_window)
    )
    peak_month = when(median == col("peak_median"), month)
    with_peaks = months.withColumns(
        {
            "peak_month": F.max(peak_month).over(month_window),
            "recovery_month": F.min(peak_month).over(
                Window.partitionBy("municipality").orderBy(month.desc())
            ),
        }
    )
    downturns = (
        with_peaks.filter(median < col("peak_median"))
        .groupBy("municipality", "peak_month", "peak_median")
        .agg(
            min_by(month, struct(median, month)).alias("trough_month"),
            F.min(median).alias("trough_median"),
            ((col("peak_median") - F.min(median)) / col("peak_median")).alias("depth"),
            F.min("recovery_month").alias("recovery_month"),
        )
    )
    return downturns.withColumn(
        "months_to_recover", months_between("recovery_month", "peak_month").cast("int")
    )
