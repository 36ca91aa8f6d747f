"""Streaming jobs over captured pages. Each starts a query that maintains warehouse tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from deedhouse.extract.site import extract_site_blocks
from deedhouse.functions.parcels import truncate_parcel_id
from deedhouse.operators.grouping import first_per_key, join_groups
from deedhouse.operators.lookup import ParcelList
from deedhouse.plans.enrichment import apply_sites
from deedhouse.schemas import SITE_ATTRIBUTES, Table
from deedhouse.session import run_concurrently
from deedhouse.sources.folders import materialize
from deedhouse.sources.pending import DETAIL_KINDS
from deedhouse.sources.tables import repartition_for_parsing
from deedhouse.sources.updates import upsert
from deedhouse.sources.warehouse import Transaction, Warehouse
from deedhouse.streaming.sink import start_committing

MATCH_WINDOW = timedelta(hours=72)
BURST_GAP = timedelta(minutes=30)
# The join to pages is salted for any parcel with more sales than this in one time bucket.
SALES_PER_LANE = 1000

SEEN_SALES = Table(
    "seen_sales",
    {"src_seq": "bigint", "parcel_id": "string", "scraped_micros": "bigint"},
)
SEEN_PAGES = Table(
    "seen_pages",
    {
        "page_id": "bigint",
        "parcel_id": "string",
        "page_kind": "string",
        "captured_micros": "bigint",
    },
)
SALE_PAGE_MATCHES = Table(
    "sale_page_matches",
    {
        "src_seq": "bigint",
        "page_id": "bigint",
        "parcel_id": "string",
        "page_kind": "string",
        "delay_seconds": "bigint",
    },
)
CAPTURE_BURSTS = Table(
    "capture_bursts",
    {
        "parcel_id": "string",
        "page_kind": "string",
        "burst_start": "timestamp",
        "burst_end": "timestamp",
        "n_attempts": "bigint",
        "n_failed": "bigint",
        "is_captured": "boolean",
    },
    key=("parcel_id", "page_kind"),
)


def enrich_sites(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Fill in site details as pages arrive, retrying with each new page while a parcel is still pending.

    Within a micro-batch, this means using the parcel's first page with a municipality, or else its last page.
    """

    def enrich_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        blocks = extract_site_blocks(repartition_for_parsing(batch_df, "page_id"))
        is_incomplete = col("municipality").isNull()
        page_id = col("page_id")
        order_by = [
            is_incomplete,
            when(is_incomplete, bitwise_not(page_id)).otherwise(page_id),
        ]
        candidates = blocks.select(
            "parcel_id", "page_id", "captured_at", *SITE_ATTRIBUTES
        )
        sites = materialize(
            first_per_key(candidates, ["parcel_id"], order_by), transaction.spark
        )
        apply_sites(transaction, sites, col("captured_at"), ParcelList(sites))

    return start_committing(
        pages.filter(col("page_kind") == "site"),
        warehouse,
        "enrich-sites",
        enrich_batch,
        every,
    )


def match_sales_to_pages(
    staged: DataFrame, pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append to `sale_page_matches` each detail page captured for a sale's parcel up to three days after the scrape.

    Either side can arrive arbitrarily late, so both must be retained indefinitely. They are stored as two narrow tables
    rather than as stream-stream join state, which would pin a hot parcel to one task and cannot skip old rows by
    timestamp.
    """
    sales = staged.select(
        "src_seq",
        truncate_parcel_id(col("parcel_id")).alias("parcel_id"),
        unix_micros("scraped_at").alias("scraped_micros"),
    )
    captures = (
        pages.filter(col("page_kind").isin(*DETAIL_KINDS))
        .dropna(subset=["html", "parcel_id"])
        .select(
            "page_id",
            "parcel_id",
            "page_kind",
            unix_micros("captured_at").alias("captured_micros"),
        )
    )

    def match_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        existing_sales = transaction.read(SEEN_SALES)
        new_sales, new_pages = run_concurrently(
            transaction.spark,
            lambda: transaction.append(SEEN_SALES, batch_df.dropna(subset="src_seq")),
            lambda: transaction.append(SEEN_PAGES, batch_df.dropna(subset="page_id")),
        )
        candidate_pages = _filter_to_time_range(
            transaction.read(SEEN_PAGES), "captured_micros", new_sales, "scraped_micros"
        )
        candidate_sales = _filter_to_time_range(
            existing_sales, "scraped_micros", new_pages, "captured_micros"
        )
        new_matches = _match_sales_to_pages(new_sales, candidate_pages).union(
            _match_sales_to_pages(candidate_sales, new_pages)
        )
        transaction.append(SALE_PAGE_MATCHES, new_matches)

    events = sales.unionByName(captures, allowMissingColumns=True)
    return start_committing(
        events, warehouse, SALE_PAGE_MATCHES.name, match_batch, every
    )


def log_capture_bursts(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each parcel's capture attempts into `capture_bursts`, splitting on gaps longer than 30 minutes.

    Session windows require a watermark, so late attempts are merged with the parcel's stored bursts instead. A late
    attempt may merge two existing bursts into one.
    """
    keys = list(CAPTURE_BURSTS.key)
    attempts = pages.dropna(subset="parcel_id").select(
        *keys, "captured_at", col("html").isNull().alias("failed")
    )

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # Attempts in one 30-minute bucket always share a burst, so even a constantly retried parcel yields few rows.
        buckets = batch_df.groupBy(
            *keys, _time_bucket(unix_micros("captured_at"), BURST_GAP).alias("slot")
        ).agg(
            F.min("captured_at").alias("burst_start"),
            F.max("captured_at").alias("burst_end"),
            count("*").alias("n_attempts"),
            count_if("failed").alias("n_failed"),
        )
        incoming = materialize(buckets.drop("slot"), transaction.spark)
        existing = transaction.read(CAPTURE_BURSTS).join(incoming, keys, "left_semi")
        upsert(
            transaction,
            CAPTURE_BURSTS,
            _merge_adjacent_bursts(incoming.union(existing.select(*incoming.columns))),
        )

    return start_committing(
        attempts, warehouse, CAPTURE_BURSTS.name, merge_batch, every
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _time_bucket(micros: Column, bucket_size: timedelta) -> Column:
    return micros - pmod(micros, lit(_to_micros(bucket_size)))


def _filter_to_time_range(
    df: DataFrame, time_col: str, incoming: DataFrame, incoming_time_col: str
) -> DataFrame:
    """Filter `df` to the time range that can match `incoming`, using literal bounds so the scan can skip older files."""
    earliest, latest = incoming.agg(
        F.min(incoming_time_col), F.max(incoming_time_col)
    ).first()
    if earliest is None:
        return df.filter("false")
    return df.filter(
        col(time_col).between(
            earliest - _to_micros(MATCH_WINDOW), latest + _to_micros(MATCH_WINDOW)
        )
    )


def _match_sales_to_pages(sales: DataFrame, pages: DataFrame) -> DataFrame:
    """Range-join sales to pages. A three-day bucket in the join key avoids cross-joining a hot parcel's full history."""
    page_bucket = _time_bucket(col("captured_micros"), MATCH_WINDOW)
    bucketed_pages = pages.withColumn(
        "slot", explode(array(page_bucket, page_bucket - _to_micros(MATCH_WINDOW)))
    )
    bucketed_sales = sales.withColumn(
        "slot", _time_bucket(col("scraped_micros"), MATCH_WINDOW)
    )
    pairs = _salted_join(bucketed_sales, bucketed_pages, ["parcel_id", "slot"])
    in_window = pairs.filter(
        (col("captured_micros") - col("scraped_micros")).between(
            0, _to_micros(MATCH_WINDOW)
        )
    )
    with_delay = in_window.withColumn(
        "delay_seconds", expr("(captured_micros - scraped_micros) div 1000000")
    )
    return with_delay.select(*SALE_PAGE_MATCHES.columns)


def _salted_join(sales: DataFrame, pages: DataFrame, keys: list[str]) -> DataFrame:
    """Join on `keys`, salting hot keys: each sale gets one salt value and pages are replicated across all of them."""
    hot_keys = (
        sales.groupBy(*keys)
        .agg(ceil(count("*") / SALES_PER_LANE).alias("n_lanes"))
        .filter("n_lanes > 1")
    )
    hot_keys, n_salts = materialize(hot_keys), coalesce("n_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_groups(df, hot_keys, keys, "left")
            .withColumn("lane", salt)
            .drop("n_lanes")
        )

    sale_salt = pmod(xxhash64("src_seq"), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return add_salt(sales, sale_salt).join(add_salt(pages, all_salts), [*keys, "lane"])


def _merge_adjacent_bursts(partial_bursts: DataFrame) -> DataFrame:
    window = Window.partitionBy(*CAPTURE_BURSTS.key).orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = unix_micros("burst_start") - unix_micros(
        max_previous_end
    ) > _to_micros(BURST_GAP)
    numbered = partial_bursts.withColumn("after_gap", is_new_burst).withColumn(
        "burst", count_if("after_gap").over(window)
    )
    bursts = numbered.groupBy(*CAPTURE_BURSTS.key, "burst").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("n_failed").alias("n_failed"),
    )
    return bursts.withColumn("is_captured", col("n_failed") < col("n_attempts"))
