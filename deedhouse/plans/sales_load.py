"""Load staged sales: insert new parcels, then new sales, and quarantine truncated amounts and rejects."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    struct,
    when,
    xxhash64,
    year,
)

from deedhouse.functions.parcels import truncate_parcel_id, parcel_id_fits
from deedhouse.operators import sales
from deedhouse.operators.grouping import join_groups
from deedhouse.operators.numbering import highest
from deedhouse.operators.sieve import KeyFilter
from deedhouse.plans.jobs import already_ran
from deedhouse.schemas import (
    AMOUNT_ERRORS,
    DIM_PARCEL,
    FACT_SALES,
    QUARANTINE_TABLES,
    REJECTS,
    RESIDENTIAL_DETAILS,
)
from deedhouse.session import run_concurrently
from deedhouse.sources.folders import materialize
from deedhouse.sources.parcel_index import look_up_keys
from deedhouse.sources.pending import DETAIL_KINDS, enlist
from deedhouse.sources.warehouse import Transaction, Warehouse

STAGING_ORDER = ("src_seq",)
# Maximum batch size for broadcasting parcel keys (about 25 MB).
BROADCAST_ROWS = 500_000
# Building a KeyFilter shuffles the batch, so it only pays off above this ratio of stored facts to staged rows.
FACTS_PER_SIEVED_ROW = 2

_TABLES_WITH_IDS = (
    DIM_PARCEL,
    FACT_SALES,
    RESIDENTIAL_DETAILS,
    *QUARANTINE_TABLES.values(),
)


class RejectedRowsError(ValueError):
    """Raised when a strict load finds a rejected row. `place` overrides the source and id as the reported location."""

    def __init__(self, reject: Row, place: str | None = None):
        place = place or f"{reject.source} {reject.source_id}"
        super().__init__(
            f"nothing was loaded because of {reject.reason} in {place}: {reject.raw}"
        )


@dataclass(frozen=True)
class LoadOptions:
    """Options for a sales load.

    `loaded_at` is the timestamp for new and updated parcels. A `strict` load fails on the first reject and changes
    nothing.
    """

    loaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    strict: bool = False

    def check(self, rejects: DataFrame) -> None:
        if self.strict and (reject := rejects.first()):
            raise RejectedRowsError(reject)


class Batch:
    """A batch of staged rows to load into the dimension and fact tables. `precedence` resolves conflicting rows.

    Parcel keys are looked up once, without shuffling the dimension: a small batch is broadcast, and a large one is
    joined with the bucketed index. Only the fact partitions for the batch's years are read, and they are filtered
    before any shuffle: by parcel for a small batch, or by a `KeyFilter` on the sale keys for a large one.

    A large batch comparable in size to a stored table is joined with it directly, which is cheaper than prefiltering.
    """

    def __init__(
        self,
        transaction: Transaction,
        staged: DataFrame,
        precedence: Sequence[Column | str] = STAGING_ORDER,
    ):
        self._transaction = transaction
        self._staged = staged
        self._precedence = precedence
        stats = (
            count("*"),
            collect_set(year("sales_date")),
            F.min("sales_date"),
            F.max("sales_date"),
        )
        bounds = F.min(truncate_parcel_id(col("parcel_id"))), F.max("parcel_id")
        n_rows, self._years, *self._date_range, self._parcel_range = staged.agg(
            *stats, array(*bounds)
        ).first()
        self._n_rows = n_rows
        self._is_small = n_rows <= BROADCAST_ROWS

    @cached_property
    def keys(self) -> DataFrame:
        """The stored `parcel_id` and `id` of the batch's parcels, by full or truncated id. May include others."""
        parcel_id = col("parcel_id")
        id_variants = when(parcel_id_fits(parcel_id), array(parcel_id))
        id_variants = id_variants.otherwise(
            array(parcel_id, truncate_parcel_id(parcel_id))
        )
        lookup_ids = self._staged.select(explode(id_variants).alias("parcel_id"))
        parcels = self._transaction.read(DIM_PARCEL).select("parcel_id", "id")
        if not self._is_small:
            is_dimension_small = parcels.count() <= self._n_rows
            return (
                parcels
                if is_dimension_small
                else materialize(look_up_keys(self._transaction, lookup_ids))
            )
        if not self._transaction.has_table(DIM_PARCEL):
            return parcels
        hashes = broadcast(lookup_ids.select(xxhash64("parcel_id").alias("mentioned")))
        candidates = parcels.filter(col("parcel_id").between(*self._parcel_range))
        return materialize(
            candidates.join(
                hashes, xxhash64("parcel_id") == col("mentioned"), "left_semi"
            )
        )

    def add_parcels(self, loaded_at: datetime) -> DataFrame:
        """Insert staged parcels that are missing from the dimension, and return them.

        New surrogate keys start above the maximum id across all tables, so that a new parcel never inherits orphaned
        sales or details.
        """
        keys, last_id = run_concurrently(
            self._transaction.spark, lambda: self.keys, self._last_id
        )
        listings = sales.build_parcel_listings(
            self._staged, self._precedence, lineage=["batch_id"]
        )
        new_listings = join_groups(
            listings, self._sized(keys), ["parcel_id"], "left_anti"
        )
        new_parcels = sales.to_new_parcel_rows(
            sales.deduplicate_listings(new_listings), last_id, loaded_at
        )
        inserted = self._transaction.append(DIM_PARCEL, new_parcels, self._tasks(1))
        self.keys = keys.union(inserted.select(*keys.columns))
        return inserted

    def add_facts(
        self, loadable_sales: DataFrame, undated_scope: Sequence[str] = ()
    ) -> None:
        """Insert new sales for known parcels. `loadable_sales` holds the batch's typed rows that qualify as facts."""
        parcels = self._sized(self.keys)
        keyed_sales = sales.with_parcel_key(loadable_sales, parcels)
        stored_facts = self._transaction.read(FACT_SALES, parts=self._years)
        facts = stored_facts.filter(col("sales_date").between(*self._date_range))
        if self._is_small:
            facts = facts.join(parcels, "id", "left_semi")
        elif stored_facts.count() > FACTS_PER_SIEVED_ROW * self._n_rows:
            facts = KeyFilter(
                keyed_sales.select("id", "sales_date"), self._n_rows
            ).sift(facts)
        new_sales = sales.find_new_sales(
            keyed_sales, facts, self._precedence, undated_scope
        )
        self._transaction.append(
            FACT_SALES, new_sales, self._tasks(len(self._years) + 1)
        )

    def enlist(self, kind: str, new_parcels: DataFrame) -> None:
        enlist(self._transaction, kind, new_parcels, self._tasks(1))

    def _tasks(self, max_tasks: int) -> int | None:
        """Return the number of write tasks for a small batch, or None to let Spark decide for a large one."""
        return (
            min(max_tasks, self._transaction.spark.sparkContext.defaultParallelism)
            if self._is_small
            else None
        )

    def _sized(self, keys: DataFrame) -> DataFrame:
        return broadcast(keys) if self._is_small else keys

    def _last_id(self) -> int:
        tables = [
            self._transaction.read(table)
            for table in _TABLES_WITH_IDS
            if self._transaction.has_table(table)
        ]
        return highest("id", *tables) if tables else 0


def load_staged_sales(
    warehouse: Warehouse,
    staged: DataFrame,
    job: str,
    options: LoadOptions | None = None,
) -> None:
    """Load staged sales as one batch. On conflict, existing rows take precedence, then the lowest `src_seq`."""
    if already_ran(warehouse, job):
        return
    options = options or LoadOptions()
    rejects = sales.get_sales_rejects(staged)
    options.check(rejects)
    with warehouse.transaction(job) as transaction:
        merge_sales(transaction, staged, rejects, options.loaded_at)


def merge_sales(
    transaction: Transaction,
    staged: DataFrame,
    rejects: DataFrame,
    loaded_at: datetime,
    precedence: Sequence[Column | str] = STAGING_ORDER,
    separate_batches: bool = False,
) -> None:
    """Merge staged sales into the dimension, fact and error tables and the worklists, and store their `rejects`.

    `precedence` resolves conflicts between staged rows for the same parcel or sale. With `separate_batches`, the
    result is equivalent to loading each `batch_id` sequentially, but is still computed in one pass.
    """
    batch_columns = ["batch_id"] if separate_batches else []
    # Rank rows by their raw staged values, before any casting.
    ranked = staged.withColumn("rank", struct(*batch_columns, *precedence))

    def load_parcels_and_sales() -> None:
        batch = Batch(transaction, ranked, ["rank"])
        new_parcels = batch.add_parcels(loaded_at)
        run_concurrently(
            transaction.spark,
            lambda: batch.add_facts(
                sales.get_loadable_sales(ranked), undated_scope=batch_columns
            ),
            *[partial(batch.enlist, kind, new_parcels) for kind in DETAIL_KINDS],
        )

    run_concurrently(
        transaction.spark,
        load_parcels_and_sales,
        lambda: quarantine_truncated_amounts(transaction, staged),
        lambda: transaction.append(REJECTS, rejects),
    )


def quarantine_truncated_amounts(transaction: Transaction, staged: DataFrame) -> None:
    """Append all rows with a truncated amount to the error table, without deduplicating against existing rows."""
    transaction.append(AMOUNT_ERRORS, sales.get_truncated_sales(staged))
