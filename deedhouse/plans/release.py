"""Release quarantined sales into the fact table once their truncated amounts can be recovered from owner history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, year

from deedhouse.audits.reconciliation import (
    TRUNCATED_SALE_KEY,
    classify_truncated_sales,
    recover_truncated_amounts,
)
from deedhouse.plans.jobs import begin_next_run
from deedhouse.schemas import AMOUNT_ERRORS, DIM_PARCEL, FACT_SALES, HISTORY_STAGING
from deedhouse.session import run_concurrently
from deedhouse.sources.folders import materialize
from deedhouse.sources.updates import replace_rows
from deedhouse.sources.warehouse import Warehouse

_UNRELEASED_OUTCOMES = ("unrecovered", "unknown_parcel")


def release_truncated_sales(
    spark: SparkSession, location: str, history: DataFrame | None = None
) -> DataFrame:
    """Reprocess the error table of the warehouse at `location`, and return each of its rows with an `outcome`.

    Amounts are recovered from `history` (e.g. the `owner_histories` of all captured pages), which defaults to history
    staging. In one commit, `released` rows are inserted as facts, and `released`, `already_stored` and `duplicate` rows
    are deleted from the error table. The rest remain for a later run, which is a no-op until new data arrives.
    """
    with begin_next_run(Warehouse(spark, location), "release") as transaction:
        errors = transaction.read(AMOUNT_ERRORS)
        recovery = recover_truncated_amounts(
            errors, transaction.read(HISTORY_STAGING) if history is None else history
        )
        recovered_amounts = materialize(
            recovery.filter(col("recovered_amount").isNotNull())
        )
        (years,) = recovered_amounts.agg(collect_set(year("sales_date"))).first()
        parcels_and_facts = transaction.read(DIM_PARCEL), transaction.read(
            FACT_SALES, parts=years
        )
        classified = materialize(
            classify_truncated_sales(errors, recovered_amounts, *parcels_and_facts)
        )

        released = classified.filter(col("outcome") == "released").withColumn(
            "sales_amount", col("recovered_amount")
        )
        resolved_keys = (
            classified.filter(~col("outcome").isin(*_UNRELEASED_OUTCOMES))
            .select(*TRUNCATED_SALE_KEY)
            .distinct()
        )
        run_concurrently(
            spark,
            lambda: transaction.append(FACT_SALES, released),
            lambda: replace_rows(
                transaction, AMOUNT_ERRORS, materialize(resolved_keys)
            ),
        )
    return classified.drop("id")
