"""Parse and validate the past sales in a parcel's owner history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, to_json, trim, when

from deedhouse.functions.values import nominal_price_to_null, to_money, to_sale_date
from deedhouse.operators.records import to_rejects
from deedhouse.schemas import HISTORY_STAGING

# Lineage for rejected entries: (source name, source ID column).
STAGING_ORIGIN = (HISTORY_STAGING.name, "src_seq")
PAGES_ORIGIN = ("site", "page_id")


def validate_history(history: DataFrame) -> DataFrame:
    """Add the fact columns `sales_date`, `sales_amount` and `owner_name`, and a `problem` code, to staged entries.

    A blank date or price is treated as unknown; a non-blank value that cannot be parsed fails validation.
    """
    date_text = trim("sale_date")
    price_text = trim("sale_price")
    sale_date = to_sale_date(date_text)
    price = to_money(price_text)
    problem = when((date_text != "") & sale_date.isNull(), "bad_date").when(
        (price_text != "") & price.isNull(), "bad_amount"
    )
    return history.withColumns(
        {
            "sales_date": sale_date,
            "sales_amount": nominal_price_to_null(price),
            "owner_name": col("owner"),
            "problem": problem,
        }
    )


def get_history_rejects(
    history: DataFrame, parcels: DataFrame, origin: tuple[str, str] = STAGING_ORIGIN
) -> DataFrame:
    """Return rejects for entries that cannot be parsed or that reference an unknown parcel."""
    keyed_df = validate_history(history).join(
        parcels.select("parcel_id", "id"), "parcel_id", "left"
    )
    validated_df = keyed_df.withColumn(
        "problem", coalesce("problem", when(col("id").isNull(), "unknown_parcel"))
    )
    return to_rejects(
        validated_df, *origin, to_json(struct("owner", "sale_date", "sale_price"))
    )
