"""Registry of the library's queries and tables, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from deedhouse.schemas import CONTROL_TABLES, WAREHOUSE_TABLES, Table
from deedhouse.streaming.pages import (
    CAPTURE_BURSTS,
    SALE_PAGE_MATCHES,
    SEEN_PAGES,
    SEEN_SALES,
)
from deedhouse.streaming.sales import (
    CURRENT_OWNERS,
    DISTINCT_SALES,
    INGESTED_BATCHES,
    LOAD_QUALITY,
    MONTHLY_TOTALS,
)

_PACKAGES = (
    "plans",
    "sources",
    "extract",
    "operators",
    "audits",
    "analytics",
    "matching",
    "models",
    "streaming",
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the functions in each package's `queries` module whose first parameters are `spark` and `data_dir`."""
    modules = [import_module(f"deedhouse.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_stored_tables() -> dict[str, Table]:
    """Return every table that a warehouse can store, keyed by name."""
    sale_stream_tables = (
        INGESTED_BATCHES,
        DISTINCT_SALES,
        MONTHLY_TOTALS,
        LOAD_QUALITY,
        CURRENT_OWNERS,
    )
    page_stream_tables = (CAPTURE_BURSTS, SALE_PAGE_MATCHES, SEEN_SALES, SEEN_PAGES)
    tables = (
        *WAREHOUSE_TABLES,
        *CONTROL_TABLES,
        *sale_stream_tables,
        *page_stream_tables,
    )
    return {table.name: table for table in tables}
