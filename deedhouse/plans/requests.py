"""Enrich specific parcels on demand, leaving all others unchanged."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from deedhouse.extract.pages import filter_successful_captures
from deedhouse.extract.site import extract_first_site_details
from deedhouse.operators.grouping import first_per_key
from deedhouse.operators.lookup import ParcelList, Parcels
from deedhouse.plans import enrichment
from deedhouse.plans.jobs import already_ran
from deedhouse.schemas import (
    DIM_PARCEL,
    FACT_SALES,
    REJECTS,
    RESIDENTIAL_DETAILS,
    SITE_STAGING,
)
from deedhouse.sources.folders import materialize
from deedhouse.sources.pending import DETAIL_KINDS, check_kind, pending_parcels
from deedhouse.sources.updates import replace_rows
from deedhouse.sources.warehouse import Snapshot, Transaction, Warehouse


def enrich_parcels(
    warehouse: Warehouse,
    pages: DataFrame,
    parcels: Parcels,
    job: str,
    loaded_at: datetime | None = None,
    kinds: Sequence[str] = DETAIL_KINDS,
) -> DataFrame:
    """Fill in missing details for the requested parcels in one commit. `parcels` is one id, several, or a DataFrame.

    Site enrichment also loads the sale history from each parcel's first site page exactly once, even if the parcel is
    already enriched. Ids must match exactly, and nothing is written for unknown ids.

    Returns one row per distinct id: whether it `is_known`, its first usable page of each kind, its resulting
    `municipality` and `bed_rooms`, and what the job added. Rerunning a finished job only returns those rows.
    """
    for kind in kinds:
        check_kind(kind)
    requested = ParcelList.of(warehouse.spark, parcels)
    sites = materialize(
        extract_first_site_details(requested.pick(pages), with_history=True)
    )
    if not already_ran(warehouse, job):
        with warehouse.transaction(job) as transaction:
            if "residential" in kinds:
                _enrich_buildings(transaction, pages, requested)
            if "site" in kinds:
                _enrich_sites(
                    transaction, sites, requested, loaded_at or datetime.now(UTC)
                )
    return _get_enrichment_outcomes(warehouse.snapshot(), pages, sites, requested, job)


def _enrich_buildings(
    transaction: Transaction, pages: DataFrame, requested: ParcelList
) -> None:
    pending = ParcelList(
        materialize(requested.pick(pending_parcels(transaction, "residential")))
    )
    if not pending.is_empty:
        buildings, rejects = enrichment.read_buildings(pages, pending)
        enrichment.merge_buildings(transaction, buildings, pending.rows)
        transaction.append(REJECTS, rejects)


def _enrich_sites(
    transaction: Transaction,
    sites: DataFrame,
    requested: ParcelList,
    loaded_at: datetime,
) -> None:
    """Apply site details and sale history to the requested parcels.

    As in a full run, a row in site staging takes precedence over the page. Other parcels' rows remain staged.
    """
    known_parcels = ParcelList(
        materialize(requested.pick(transaction.read(DIM_PARCEL)).select("parcel_id"))
    )
    sites = known_parcels.pick(sites)
    history_entries = enrichment.unapplied_history(transaction, sites).withColumn(
        "src_seq", col("entry_pos")
    )
    enrichment.merge_page_history(transaction, materialize(history_entries))

    staged = known_parcels.pick(transaction.read(SITE_STAGING, lineage=True))
    candidates = staged.unionByName(sites.drop("history"), allowMissingColumns=True)
    deduplicated = first_per_key(
        candidates, ["parcel_id"], [col("src_seq").isNull(), "src_seq"]
    )
    enrichment.apply_sites(transaction, deduplicated, lit(loaded_at), known_parcels)
    replace_rows(transaction, SITE_STAGING, staged.select("parcel_id").distinct())


def _get_enrichment_outcomes(
    snapshot: Snapshot,
    pages: DataFrame,
    sites: DataFrame,
    requested: ParcelList,
    job: str,
) -> DataFrame:
    captures = requested.pick(filter_successful_captures(pages, "residential"))
    building_pages = captures.groupBy("parcel_id").agg(
        F.min("page_id").alias("residential_page_id")
    )
    parcels = materialize(
        requested.pick(snapshot.read(DIM_PARCEL)).select(
            "parcel_id", "id", "municipality"
        )
    )
    details = snapshot.read(RESIDENTIAL_DETAILS, lineage=True).join(
        parcels, "id", "left_semi"
    )
    added_facts = snapshot.read(FACT_SALES, lineage=True).filter(col("job") == job)
    totals = added_facts.groupBy("id").agg(
        count("*").alias("n_sales"), F.sum("sales_amount").alias("amount_added")
    )
    return (
        requested.rows.join(
            sites.select("parcel_id", col("page_id").alias("site_page_id")),
            "parcel_id",
            "left",
        )
        .join(building_pages, "parcel_id", "left")
        .join(
            parcels.join(details, "id", "left").join(totals, "id", "left"),
            "parcel_id",
            "left",
        )
        .select(
            "parcel_id",
            col("id").isNotNull().alias("is_known"),
            "site_page_id",
            "residential_page_id",
            "municipality",
            "bed_rooms",
            col("job").eqNullSafe(job).alias("details_added"),
            coalesce("n_sales", lit(0)).alias("n_sales_added"),
            "amount_added",
        )
    )
