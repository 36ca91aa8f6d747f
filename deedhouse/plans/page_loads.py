"""Load sales from captured result pages, either for one street search or as a backfill of whole years.

Each page is parsed, and its invalid rows rejected, by the first load that receives it. Its rows are written to
`listed_sales`, which is partitioned by year and sorted by street, so a search scans little more than the matching rows.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from deedhouse.extract.results import build_result_rejects, result_records
from deedhouse.operators.records import filter_valid
from deedhouse.operators.sales import with_sale_problems
from deedhouse.operators.search import Backfill, StreetSearch, street_key
from deedhouse.operators.sieve import semi_join_keys
from deedhouse.plans.jobs import already_ran
from deedhouse.plans.sales_load import LoadOptions, merge_sales
from deedhouse.schemas import LISTED_SALES, PARSED_PAGES
from deedhouse.session import run_concurrently
from deedhouse.sources.csv_files import export_sales
from deedhouse.sources.folders import materialize
from deedhouse.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

_PAGE_ORDER = ("page_id", "row_pos")


def load_street(
    warehouse: Warehouse,
    pages: DataFrame,
    search: StreetSearch,
    csv_destination: str,
    job: str,
    options: LoadOptions | None = None,
) -> int | None:
    """Load the sales matching a street search, and also export them as a CSV batch.

    Returns the number of matching rows, or None if the job has already finished.
    """
    if already_ran(warehouse, job):
        return None

    def export_and_count(matches: DataFrame) -> int:
        export_sales(matches, csv_destination)
        return matches.count()

    with warehouse.transaction(job) as transaction:
        n_matches = _load_matches(
            transaction,
            pages,
            search,
            _PAGE_ORDER,
            options or LoadOptions(),
            export_and_count,
        )
    log.info("found %d rows on %s", n_matches, search)
    return n_matches


def backfill_years(
    warehouse: Warehouse,
    pages: DataFrame,
    first_year: int,
    last_year: int,
    job: str,
    options: LoadOptions | None = None,
    initials: str = Backfill.initials,
) -> list[tuple[int, str]] | None:
    """Backfill sales for a range of years, on streets starting with any of `initials` (a to z by default).

    Equivalent to loading each year and letter sequentially, newest year first, so a parcel's attributes come from its
    latest sale. That order is applied as a sort key, so the pages are read only once. Returns the (year, letter) pairs
    with no results, or None if the job has already finished.
    """
    backfill = Backfill(first_year, last_year, initials)
    if already_ran(warehouse, job):
        return None
    precedence = [*backfill.precedence(), *_PAGE_ORDER]
    options = options or LoadOptions()
    with warehouse.transaction(job) as transaction:
        empty_slices = _load_matches(
            transaction, pages, backfill, precedence, options, backfill.empty_slices
        )
    for year, letter in empty_slices:
        log.info("no results in %d for streets starting with %s", year, letter)
    return empty_slices


def search_listed_sales(
    snapshot: Snapshot, search: StreetSearch | Backfill
) -> DataFrame:
    """Return the valid rows matching `search` across all parsed result pages."""
    return filter_valid(
        snapshot.read(LISTED_SALES, parts=search.period.years())
    ).filter(search.matches_listed())


def _load_matches[T](
    transaction: Transaction,
    pages: DataFrame,
    search: StreetSearch | Backfill,
    precedence: Sequence[Column | str],
    options: LoadOptions,
    report_fn: Callable[[DataFrame], T],
) -> T:
    """Load the matching rows from `pages`, run `report_fn` on them concurrently, and return its result."""
    new_pages, input_page_ids = pages.filter(col("page_kind") == "results"), None
    if transaction.has_table(PARSED_PAGES):
        input_page_ids = new_pages.select("page_id")
        unparsed_ids = materialize(
            input_page_ids.join(transaction.read(PARSED_PAGES), "page_id", "left_anti")
        )
        new_pages = semi_join_keys(new_pages, unparsed_ids)
    records = transaction.append(
        LISTED_SALES, result_records(new_pages).withColumn("street_key", street_key())
    )
    matches = search_listed_sales(transaction, search).withColumn(
        "batch_id", lit(transaction.version + 1)
    )
    if input_page_ids is not None:
        matches = materialize(matches.join(input_page_ids, "page_id", "left_semi"))

    if options.strict:
        sale_rejects = build_result_rejects(
            with_sale_problems(matches.withColumn("problem", lit(None)))
        )
        options.check(build_result_rejects(records).union(sale_rejects))
    rejects = build_result_rejects(with_sale_problems(records))
    return run_concurrently(
        transaction.spark,
        lambda: merge_sales(
            transaction, matches, rejects, options.loaded_at, precedence
        ),
        lambda: transaction.append(
            PARSED_PAGES, new_pages.select("page_id").hint("rebalance")
        ),
        lambda: report_fn(matches),
    )[-1]
