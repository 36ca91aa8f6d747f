"""Reconcile stored sales against owner histories and against each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lag,
    left,
    length,
    lit,
    min_by,
    regexp_replace,
    sequence,
    struct,
    substring_index,
    when,
)

from deedhouse.functions.values import TRUNCATION_MARKER, NOMINAL_PRICE, is_truncated
from deedhouse.operators.facts import (
    deed_precedence,
    filter_priced,
    get_max_daily_amounts,
)
from deedhouse.operators.grouping import join_groups
from deedhouse.operators.history import validate_history
from deedhouse.operators.numbering import with_row_ids
from deedhouse.operators.records import filter_valid
from deedhouse.operators.sales import with_parcel_key
from deedhouse.schemas import FACT_SALES

# The key columns that determine how a truncated amount is recovered.
TRUNCATED_SALE_KEY = ("parcel_id", "sales_date", "sales_amount")


def reconcile_history_with_facts(
    history: DataFrame, parcels: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare the history and fact amounts for every dated sale of the parcels that have a history."""
    first_prices = (
        _get_dated_history_entries(history)
        .groupBy("parcel_id", "sales_date")
        .agg(min_by("sales_amount", "src_seq").alias("history_amount"))
    )
    history_sales = with_parcel_key(first_prices, parcels).withColumn(
        "is_listed", lit(True)
    )
    stored_sales = (
        get_max_daily_amounts(facts)
        .join(history_sales.select("id"), "id", "left_semi")
        .withColumn("is_stored", lit(True))
    )
    status = (
        when(col("is_stored").isNull(), "history_only")
        .when(col("is_listed").isNull(), "fact_only")
        .when(col("history_amount").eqNullSafe(col("sales_amount")), "match")
        .otherwise("amount_differs")
    )
    return history_sales.join(stored_sales, ["id", "sales_date"], "full").select(
        "id",
        "sales_date",
        "history_amount",
        col("sales_amount").alias("fact_amount"),
        status.alias("status"),
    )


def recover_truncated_amounts(
    amount_errors: DataFrame, history: DataFrame
) -> DataFrame:
    """Prefix-match each truncated amount against the history prices for the same parcel and date.

    An amount is recovered if exactly one price matches. Prices are exploded into their digit prefixes and aggregated
    before the join, which avoids a many-to-many join on dates with many truncated amounts and many prices.
    """
    join_keys = ["parcel_id", "sales_date"]
    amount = col("sales_amount")
    known_digits = when(
        is_truncated(amount),
        regexp_replace(substring_index(amount, TRUNCATION_MARKER, 1), r"\D", ""),
    )
    truncated_amounts = (
        amount_errors.select(*join_keys, amount)
        .distinct()
        .withColumn("digits", known_digits)
    )

    prices = (
        _get_dated_history_entries(history)
        .filter(amount > NOMINAL_PRICE)
        .select(*join_keys, amount)
    )
    candidate_prices = join_groups(
        prices, amount_errors.select(*join_keys).distinct(), join_keys, "left_semi"
    ).distinct()
    dollars = floor(amount).cast("string")
    prefix_lengths = candidate_prices.withColumn(
        "n", explode(sequence(lit(1), length(dollars)))
    )
    prefix_lookup = prefix_lengths.groupBy(
        *join_keys, left(dollars, col("n")).alias("digits")
    ).agg(
        count("*").alias("n_candidates"),
        when(count("*") == 1, F.max(amount)).alias("recovered_amount"),
    )
    return (
        truncated_amounts.join(prefix_lookup, [*join_keys, "digits"], "left")
        .drop("digits")
        .fillna(0, ["n_candidates"])
    )


def classify_truncated_sales(
    errors: DataFrame, prices: DataFrame, parcels: DataFrame, facts: DataFrame
) -> DataFrame:
    """Add an `outcome` to every error row, plus `id` and `recovered_amount` where it has a match in `prices`.

    In order of precedence, a row is `unrecovered` if it has no price, `unknown_parcel` if its parcel is missing, or
    `already_stored` if a fact exists for its parcel and date. Of the remaining rows, one per parcel and date is marked
    `released` and the others `duplicate`.
    """
    join_keys = ["id", "sales_date"]
    keyed_prices = prices.join(parcels.select("parcel_id", "id"), "parcel_id", "left")
    stored_keys = (
        facts.join(keyed_prices, join_keys, "left_semi")
        .select(*join_keys, lit(True).alias("is_stored"))
        .distinct()
    )
    skip_reason = (
        when(col("recovered_amount").isNull(), "unrecovered")
        .when(col("id").isNull(), "unknown_parcel")
        .when(col("is_stored"), "already_stored")
    )
    joined_errors = join_groups(
        errors,
        keyed_prices.join(stored_keys, join_keys, "left"),
        TRUNCATED_SALE_KEY,
        "left",
    )
    candidates = with_row_ids(joined_errors.withColumn("obstacle", skip_reason))
    best_row_id = min_by(
        "row_id", struct(*deed_precedence("recovered_amount"), "sales_amount", "row_id")
    ).alias("best")
    with_best_id = join_groups(
        candidates,
        candidates.filter(col("obstacle").isNull())
        .groupBy(*join_keys)
        .agg(best_row_id),
        join_keys,
        "left",
    )
    outcome = coalesce(
        "obstacle",
        when(col("row_id") == col("best"), "released").otherwise("duplicate"),
    )
    return with_best_id.select(
        *errors.columns, "id", "recovered_amount", outcome.alias("outcome")
    )


def find_double_recorded_sales(facts: DataFrame, within_days: int = 14) -> DataFrame:
    """Find sales that repeat a parcel, price and buyer up to `within_days` later, which the table's key cannot catch."""
    distinct_sales = (
        filter_priced(facts)
        .dropna(subset="owner_name")
        .select(*FACT_SALES.columns)
        .distinct()
    )
    sale_window = Window.partitionBy("id", "sales_amount", "owner_name").orderBy(
        "sales_date"
    )
    return (
        distinct_sales.withColumn("earlier_date", lag("sales_date").over(sale_window))
        .withColumn("days_apart", datediff("sales_date", "earlier_date"))
        .filter(col("days_apart") <= within_days)
    )


def _get_dated_history_entries(history: DataFrame) -> DataFrame:
    return filter_valid(validate_history(history)).filter(col("sales_date").isNotNull())
