"""Corporate investor purchases, sales and holdings of homes by municipality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from deedhouse.analytics.ownership import build_ownership_periods
from deedhouse.functions.owners import is_investor
from deedhouse.operators.facts import filter_residential

_FLOW_COLUMNS = ("n_transfers", "n_firm_buys", "n_firm_sales")
_STOCK_COLUMNS = ("n_homes", "n_firm_held")


def compute_investor_flows(
    facts: DataFrame, parcels: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count home transfers and year-end holdings by municipality and year, including years with no activity.

    A transfer between firms counts as both a purchase and a sale. Each ownership period emits a +1 event at its start
    and a -1 event at its end, so holdings are a running sum and periods do not have to be exploded into one row per
    year.
    """
    periods = build_ownership_periods(facts).join(
        filter_residential(parcels).select("id", "municipality"), "id"
    )
    is_firm, was_firm = (
        is_investor(col(name)).cast("int") for name in ("owner", "previous_owner")
    )
    start_event = array(
        F.year("valid_from"), lit(1), is_firm, was_firm, lit(1), is_firm
    )
    end_event = array(F.year("valid_to"), lit(0), lit(0), lit(0), lit(-1), -is_firm)
    columns = ["sale_year", *_FLOW_COLUMNS, *_STOCK_COLUMNS]
    events = periods.select(
        "municipality", explode(array(start_event, end_event)).alias("event")
    )
    deltas = events.select(
        "municipality", *[col("event")[i].alias(name) for i, name in enumerate(columns)]
    )

    year = col("sale_year")
    year_window = Window.partitionBy("municipality").orderBy("sale_year")
    yearly_deltas = (
        deltas.dropna(subset="sale_year")
        .groupBy("municipality", year)
        .sum(*_FLOW_COLUMNS, *_STOCK_COLUMNS)
    )
    # Forward-fill holdings into years with no events. The first row also supplies zero-filled rows for earlier years.
    year_ranges = yearly_deltas.toDF("municipality", *columns).withColumns(
        {
            **{name: F.sum(name).over(year_window) for name in _STOCK_COLUMNS},
            "is_first": row_number().over(year_window) == 1,
            "next_change": lead(year, default=last_year + 1).over(year_window),
        }
    )
    report_year = col("shown_year")
    calendar = year_ranges.withColumn(
        "shown_year", explode(sequence(lit(first_year), lit(last_year)))
    )
    counts = calendar.filter(
        (col("is_first") | (report_year >= year)) & (report_year < col("next_change"))
    ).select(
        "municipality",
        report_year.alias("sale_year"),
        *[
            when(report_year == year, col(name)).otherwise(0).alias(name)
            for name in _FLOW_COLUMNS
        ],
        *[
            when(report_year >= year, col(name)).otherwise(0).alias(name)
            for name in _STOCK_COLUMNS
        ],
    )
    return counts.withColumn("firm_share", try_divide("n_firm_held", "n_homes"))
