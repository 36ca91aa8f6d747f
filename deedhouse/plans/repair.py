"""Repair violations of unique and foreign key constraints, which file storage does not enforce, without data loss."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deedhouse.audits.integrity import find_invalid_fact_keys, classify_facts
from deedhouse.operators.grouping import join_groups
from deedhouse.plans.jobs import begin_next_run
from deedhouse.schemas import (
    DIM_PARCEL,
    FACT_SALES,
    QUARANTINE_TABLES,
    RESIDENTIAL_DETAILS,
    Table,
)
from deedhouse.session import run_concurrently
from deedhouse.sources.folders import materialize
from deedhouse.sources.updates import replace_rows
from deedhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


def repair_warehouse(spark: SparkSession, location: str) -> dict[str, int]:
    """Quarantine the fact and details rows that violate a key constraint, and return their counts by outcome.

    A row with no matching parcel is an `orphan`. Facts are deduplicated per parcel and day, keeping the highest amount
    and breaking ties by smallest owner name; the rest are marked `duplicate` or `conflict`. Rows are moved intact, with
    their lineage, in one commit. Only folders containing an invalid key are rewritten, so a second repair is a no-op.
    """
    with begin_next_run(Warehouse(spark, location), "repair") as transaction:
        fact_counts, detail_counts = run_concurrently(
            spark,
            lambda: _repair_facts(transaction),
            lambda: _repair_details(transaction),
        )
    outcome_counts = dict(fact_counts + detail_counts)
    log.info("rows moved to quarantine: %s", outcome_counts or "none")
    return outcome_counts


def _repair_facts(transaction: Transaction) -> Counter:
    facts = transaction.read(FACT_SALES, lineage=True)
    invalid_keys = materialize(
        find_invalid_fact_keys(facts, transaction.read(DIM_PARCEL))
    )
    classified = materialize(classify_facts(facts, invalid_keys))
    is_kept = col("outcome") == "kept"
    replace_rows(
        transaction,
        FACT_SALES,
        invalid_keys.select("sales_date", "id"),
        classified.filter(is_kept),
    )
    return _quarantine(transaction, FACT_SALES, classified.filter(~is_kept))


def _repair_details(transaction: Transaction) -> Counter:
    details = transaction.read(RESIDENTIAL_DETAILS, lineage=True)
    orphan_ids = materialize(
        details.select("id").join(transaction.read(DIM_PARCEL), "id", "left_anti")
    )
    replace_rows(transaction, RESIDENTIAL_DETAILS, orphan_ids)
    orphans = join_groups(details, orphan_ids, ["id"], "left_semi")
    return _quarantine(
        transaction, RESIDENTIAL_DETAILS, orphans.withColumn("outcome", lit("orphan"))
    )


def _quarantine(transaction: Transaction, table: Table, rows: DataFrame) -> Counter:
    quarantined = transaction.append(
        QUARANTINE_TABLES[table], rows.withColumnRenamed("job", "written_by")
    )
    return Counter(dict(quarantined.groupBy("outcome").count().collect()))
