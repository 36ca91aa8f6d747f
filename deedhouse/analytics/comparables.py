"""Comparable sales: for every home sale, the recent sales nearest in floor area in the same municipality and style.

The search is exact, but avoids a full self-join and never loads a whole market (municipality and style) into one
task. Each market is partitioned into floor-area bands of bounded size, and the few sales outside a band that could
still be nearest neighbors are replicated into it.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from deedhouse.analytics.band_search import find_comparables_in_band
from deedhouse.operators.facts import (
    filter_valid_area,
    filter_priced,
    get_max_daily_amounts,
)
from deedhouse.operators.grouping import join_groups
from deedhouse.schemas import MONEY
from deedhouse.sources.folders import materialize

SALES_PER_TASK = 500_000

_MARKET_KEYS = ["municipality", "style"]
_PARTITION_KEYS = [*_MARKET_KEYS, "band", "salt"]
_RESULT_SCHEMA = f"id bigint, sales_date date, comp_rank int, comp_id bigint, comp_date date, comp_amount {MONEY}, area_gap int"


def find_comparable_sales(
    facts: DataFrame,
    parcels: DataFrame,
    details: DataFrame,
    top: int = 5,
    within_days: int = 365,
    sales_per_task: int = SALES_PER_TASK,
) -> DataFrame:
    """Return the `top` earlier sales of other parcels per home sale, by closest area, latest date, then lowest id."""
    homes = (
        parcels.join(filter_valid_area(details), "id")
        .select("id", *_MARKET_KEYS, "area")
        .dropna(subset=_MARKET_KEYS)
    )
    sales = materialize(get_max_daily_amounts(filter_priced(facts)).join(homes, "id"))
    bands = materialize(_assign_area_bands(sales, sales_per_task))
    banded_sales = join_groups(sales, bands, [*_MARKET_KEYS, "area"])

    subjects = banded_sales.withColumn(
        "salt", pmod(xxhash64("id", "sales_date"), "n_salts")
    )
    salts = explode(sequence(lit(0), col("n_salts") - 1))
    salted_bands = (
        bands.select(*_MARKET_KEYS, "band", "n_salts")
        .distinct()
        .select(*_MARKET_KEYS, "band", salts.alias("salt"))
    )
    candidates = join_groups(
        _get_candidates_by_band(banded_sales, top),
        salted_bands,
        [*_MARKET_KEYS, "band"],
    )

    def search_partition(
        subject_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        return find_comparables_in_band(
            subject_table, candidate_table, top, within_days
        )

    # Both sides share the same lineage, so re-alias one side with toDF to avoid ambiguous columns in the cogroup.
    columns = [*_PARTITION_KEYS, "id", "sales_date", "area"]
    grouped_subjects = (
        subjects.select(*columns).toDF(*columns).groupBy(*_PARTITION_KEYS)
    )
    return grouped_subjects.cogroup(candidates.groupBy(*_PARTITION_KEYS)).applyInArrow(
        search_partition, _RESULT_SCHEMA
    )


def _assign_area_bands(sales: DataFrame, sales_per_task: int) -> DataFrame:
    """Assign a `band` to each distinct area in a market. Bands skewed by a very common area get multiple salts."""
    area_window = Window.partitionBy(*_MARKET_KEYS).orderBy("area")
    area_counts = sales.groupBy(*_MARKET_KEYS, "area").count()
    bands = area_counts.withColumn(
        "band",
        floor((F.sum("count").over(area_window) - col("count")) / sales_per_task),
    )
    band_size = F.sum("count").over(Window.partitionBy(*_MARKET_KEYS, "band"))
    return bands.select(
        *_MARKET_KEYS,
        "area",
        "band",
        F.max("band").over(Window.partitionBy(*_MARKET_KEYS)).alias("last_band"),
        ceil(band_size / (2 * sales_per_task)).alias("n_salts"),
    )


def _get_candidates_by_band(banded_sales: DataFrame, top: int) -> DataFrame:
    """Prune the candidate sales and replicate each to every band in which it could be a comparable.

    Among sales with the same area and date, only the `top + 1` lowest ids can qualify; the extra one allows for the
    subject's own parcel. Moving `2 * top` rows through a date's candidates in area order passes at least `top` with a
    closer area, so bands beyond that offset do not need the sale.
    """
    id_window = Window.partitionBy(*_MARKET_KEYS, "area", "sales_date").orderBy("id")
    candidates = banded_sales.withColumn(
        "id_rank", row_number().over(id_window)
    ).filter(col("id_rank") <= top + 1)
    same_day_window = Window.partitionBy(*_MARKET_KEYS, "sales_date").orderBy(
        "area", "id"
    )
    band_ranges = candidates.withColumns(
        {
            "from_band": lag("band", 2 * top, 0).over(same_day_window),
            "to_band": coalesce(
                lead("band", 2 * top).over(same_day_window), "last_band"
            ),
        }
    )
    bands = explode(sequence("from_band", "to_band"))
    return band_ranges.select(
        *_MARKET_KEYS, bands.alias("band"), "id", "sales_date", "area", "sales_amount"
    )
