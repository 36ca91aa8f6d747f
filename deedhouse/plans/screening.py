"""Validate inputs without loading them, writing to the same rejects table as the load and enrichment jobs."""

from functools import reduce

from pyspark.sql import DataFrame

from deedhouse.extract.residential import building_sheets, rejected_numbers
from deedhouse.extract.results import build_result_rejects, result_records
from deedhouse.extract.site import owner_histories
from deedhouse.operators.grouping import join_groups
from deedhouse.operators.history import PAGES_ORIGIN, get_history_rejects
from deedhouse.operators.sales import get_sales_rejects, with_sale_problems
from deedhouse.plans.jobs import begin_next_run
from deedhouse.schemas import DIM_PARCEL, REJECTS
from deedhouse.sources.csv_files import (
    check_csv_records,
    split_csv_records,
    build_record_rejects,
)
from deedhouse.sources.warehouse import Warehouse


def validate_inputs(
    warehouse: Warehouse,
    staged: DataFrame | None = None,
    files: DataFrame | None = None,
    pages: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Store a reject for every invalid record, grid row, history entry and number in the inputs.

    The inputs are rows of `sales_upload`, `sales_files`, `captured_pages` and `stg_sale_history`. They are validated in
    full, regardless of what is already stored or pending. Duplicates in the input are each rejected, but rejects
    already stored by a load or an earlier validation run are skipped. Returns the inserted rejects.
    """
    with begin_next_run(warehouse, "screening") as transaction:
        parcels = transaction.read(DIM_PARCEL)
        rejects = []
        if staged is not None:
            rejects.append(get_sales_rejects(staged))
        if files is not None:
            rejects.append(
                build_record_rejects(
                    with_sale_problems(check_csv_records(split_csv_records(files)))
                )
            )
        if pages is not None:
            rejects.append(
                build_result_rejects(with_sale_problems(result_records(pages)))
            )
            rejects.append(
                get_history_rejects(owner_histories(pages), parcels, PAGES_ORIGIN)
            )
            rejects.append(rejected_numbers(building_sheets(pages), homes_only=False))
        if history is not None:
            rejects.append(get_history_rejects(history, parcels))
        if not rejects:
            raise ValueError("there is no input to screen")
        existing_rejects = transaction.read(REJECTS).distinct()
        new_rejects = join_groups(
            reduce(DataFrame.union, rejects),
            existing_rejects,
            REJECTS.columns,
            "left_anti",
        )
        inserted = transaction.append(REJECTS, new_rejects)
    return inserted.select(*REJECTS.columns)
