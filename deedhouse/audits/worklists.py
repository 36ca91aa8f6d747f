"""Worklists and backlog reports for parcel page capture."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from deedhouse.extract.pages import filter_successful_captures
from deedhouse.extract.site import extract_site_blocks
from deedhouse.operators.details import (
    find_parcels_missing_building,
    find_unstaged_site_parcels,
)
from deedhouse.operators.grouping import join_groups
from deedhouse.operators.numbering import with_position
from deedhouse.sources.folders import materialize

MAX_BACKOFF_HOURS = 7 * 24
_MICROS_PER_HOUR = 3_600_000_000


def get_building_worklist(parcels: DataFrame, details: DataFrame) -> DataFrame:
    """Return the parcels without building details, numbered by descending parcel id."""
    return _add_list_position(find_parcels_missing_building(parcels, details))


def get_site_worklist(parcels: DataFrame, site_staging: DataFrame) -> DataFrame:
    """Return the parcels whose site details are neither stored nor staged, numbered by descending parcel id."""
    return _add_list_position(find_unstaged_site_parcels(parcels, site_staging))


def summarize_backlog(
    parcels: DataFrame, details: DataFrame, site_staging: DataFrame, pages: DataFrame
) -> DataFrame:
    """Count pending parcels by capture status (captured, failed or untried), with one row per detail kind."""
    n_parcels = parcels.agg(count("*")).scalar()
    building_backlog = _summarize_backlog_for_kind(
        "residential", find_parcels_missing_building(parcels, details), pages, n_parcels
    )
    return building_backlog.unionByName(
        _summarize_backlog_for_kind(
            "site", find_unstaged_site_parcels(parcels, site_staging), pages, n_parcels
        )
    )


def build_capture_queue(
    parcels: DataFrame,
    details: DataFrame,
    site_staging: DataFrame,
    pages: DataFrame,
    max_backoff_hours: int = MAX_BACKOFF_HOURS,
) -> DataFrame:
    """Build the queue of pages to capture for pending parcels that have no usable capture.

    A site page is usable only if it has a municipality, which is required to complete the parcel. Untried pages come
    first, followed by retries ordered by `retry_after`. The backoff starts at one hour and doubles with each failure,
    so that a page that keeps failing does not starve the rest. It is capped at `max_backoff_hours`, so that every page
    is eventually retried.
    """
    join_keys = ["page_kind", "parcel_id"]
    pending_by_kind = {
        "residential": find_parcels_missing_building(parcels, details),
        "site": find_unstaged_site_parcels(parcels, site_staging),
    }
    worklists = [
        df.select(lit(kind).alias("page_kind"), "parcel_id")
        for kind, df in pending_by_kind.items()
    ]
    required_pages = materialize(reduce(DataFrame.union, worklists))

    attempts = join_groups(
        pages.dropna(subset="parcel_id"), required_pages, join_keys, "left_semi"
    )
    usable_site_pages = (
        extract_site_blocks(attempts)
        .filter(col("municipality").isNotNull())
        .select(lit("site"), "parcel_id")
    )
    usable_pages = (
        filter_successful_captures(attempts, "residential")
        .select(*join_keys)
        .union(usable_site_pages)
    )
    attempt_stats = attempts.groupBy(*join_keys).agg(
        count("*").alias("n_attempts"), F.max("captured_at").alias("last_attempt_at")
    )
    missing_pages = (
        required_pages.join(usable_pages.distinct(), join_keys, "left_anti")
        .join(attempt_stats, join_keys, "left")
        .fillna(0, ["n_attempts"])
    )

    backoff_hours = least(F.pow(2, col("n_attempts") - 1), lit(max_backoff_hours)).cast(
        "bigint"
    )
    retry_after = timestamp_micros(
        unix_micros("last_attempt_at") + backoff_hours * _MICROS_PER_HOUR
    )
    scheduled_pages = missing_pages.withColumn("retry_after", retry_after)
    order_by = [asc_nulls_first("retry_after"), desc("parcel_id"), "page_kind"]
    return with_position(scheduled_pages, "queue_position", order_by).orderBy(
        "queue_position"
    )


def _add_list_position(parcels: DataFrame) -> DataFrame:
    order_by = [desc_nulls_first("parcel_id"), "id"]
    return with_position(
        parcels.select("parcel_id", "id"), "list_position", order_by
    ).orderBy("list_position")


def _summarize_backlog_for_kind(
    kind: str, pending: DataFrame, pages: DataFrame, n_parcels: Column
) -> DataFrame:
    attempts_by_parcel = pages.filter(col("page_kind") == kind).groupBy("parcel_id")
    capture_status = attempts_by_parcel.agg(
        bool_or(col("html").isNotNull()).alias("captured")
    )
    return (
        pending.join(capture_status, "parcel_id", "left")
        .agg(
            count("*").alias("n_pending"),
            count_if("captured").alias("n_captured"),
            count_if(~col("captured")).alias("n_failed"),
            count_if(col("captured").isNull()).alias("n_untried"),
            (count("*") == 0).alias("is_finished"),
        )
        .select(lit(kind).alias("detail_kind"), n_parcels.alias("n_parcels"), "*")
    )
