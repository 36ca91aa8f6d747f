"""Checks for integrity constraints that a database would enforce but Parquet files do not."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)

from deedhouse.operators.facts import deed_precedence
from deedhouse.operators.grouping import join_groups
from deedhouse.operators.numbering import with_row_ids
from deedhouse.schemas import (
    AMOUNT_ERRORS,
    DIM_PARCEL,
    FACT_SALES,
    PARCEL_ID_LENGTH,
    RESIDENTIAL_DETAILS,
    SALES_UPLOAD,
    TAX_MAP_ID_LENGTH,
    Table,
)

DEFAULT_MAX_LENGTH = 255
MAX_LENGTH_OVERRIDES = {
    DIM_PARCEL: {
        "parcel_id": PARCEL_ID_LENGTH,
        "tax_map_id": TAX_MAP_ID_LENGTH,
        "land_use_type": 1,
    }
}
NOT_NULL_COLUMNS = {
    SALES_UPLOAD: ("parcel_id", "tax_map_id"),
    AMOUNT_ERRORS: ("parcel_id", "tax_map_id"),
    DIM_PARCEL: ("id",),
}
UNIQUE_KEYS = {
    DIM_PARCEL: (["id"], ["parcel_id"]),
    RESIDENTIAL_DETAILS: (["id"],),
    FACT_SALES: (["id", "sales_date"],),
}

_FACT_KEY = ["id", "sales_date"]


def find_orphaned_ids(
    parcels: DataFrame, facts: DataFrame, details: DataFrame
) -> DataFrame:
    """Find foreign keys in sales or building details that are missing from the parcel dimension, with row counts."""
    foreign_keys = facts.select(lit(FACT_SALES.name).alias("table_name"), "id").union(
        details.select(lit(RESIDENTIAL_DETAILS.name), "id")
    )
    key_counts = foreign_keys.groupBy("table_name", "id").agg(
        count("*").alias("n_rows")
    )
    return key_counts.join(parcels, "id", "left_anti").select(
        "table_name", "id", "n_rows"
    )


def find_invalid_fact_keys(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Find orphaned or duplicated (`id`, `sales_date`) keys, flagging foreign key violations with `is_orphan`."""
    key_counts = (
        facts.groupBy(*_FACT_KEY)
        .count()
        .join(parcels.select("id", "parcel_id"), "id", "left")
    )
    is_orphan = col("parcel_id").isNull()
    is_duplicate = col("sales_date").isNotNull() & (col("count") > 1)
    return key_counts.filter(is_orphan | is_duplicate).select(
        *_FACT_KEY, is_orphan.alias("is_orphan")
    )


def classify_facts(facts: DataFrame, invalid_keys: DataFrame) -> DataFrame:
    """Return facts matching `invalid_keys` with an `outcome`: `orphan`, `kept` (one per key), `duplicate` or `conflict`.

    `invalid_keys` is the output of `find_invalid_fact_keys`. Row ids break ties between identical rows. The row to keep
    is selected with an aggregation and joined back, so neither step needs all of a key's facts in a single task.
    """
    candidates = with_row_ids(join_groups(facts, invalid_keys, _FACT_KEY))
    deed = struct("sales_amount", "owner_name")
    best_row = min_by(
        struct("row_id", deed.alias("deed")), struct(*deed_precedence(), "row_id")
    ).alias("best")
    joined = join_groups(
        candidates,
        candidates.filter("NOT is_orphan").groupBy(*_FACT_KEY).agg(best_row),
        _FACT_KEY,
        "left",
    )
    outcome = (
        when(col("is_orphan"), "orphan")
        .when(col("row_id") == col("best.row_id"), "kept")
        .when(deed == col("best.deed"), "duplicate")
        .otherwise("conflict")
    )
    return joined.select(*facts.columns, outcome.alias("outcome"))


def count_constraint_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows that violate each length, not-null and uniqueness constraint of the given tables."""
    reports = [
        report.select(
            lit(table.name).alias("table_name"), "column_name", "rule", "n_rows"
        )
        for table, df in tables.items()
        for report in [
            _count_column_violations(table, df),
            *[_count_unique_violations(df, key) for key in UNIQUE_KEYS.get(table, ())],
        ]
    ]
    return reduce(DataFrame.unionByName, reports)


def _count_column_violations(table: Table, df: DataFrame) -> DataFrame:
    """Count violations of the row-level constraints (length and not-null) in a single pass over the table."""
    max_lengths = {
        name: DEFAULT_MAX_LENGTH
        for name, data_type in table.types.items()
        if data_type == "string"
    }
    max_lengths.update(MAX_LENGTH_OVERRIDES.get(table, {}))
    length_checks = [
        _build_violation_struct(name, "length", count_if(length(name) > limit))
        for name, limit in max_lengths.items()
    ]
    null_checks = [
        _build_violation_struct(name, "not_null", count_if(col(name).isNull()))
        for name in NOT_NULL_COLUMNS.get(table, ())
    ]
    return df.agg(array(*length_checks, *null_checks).alias("findings")).select(
        inline("findings")
    )


def _count_unique_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count rows with a duplicate key. As in SQL, keys that contain a null are treated as distinct."""
    duplicate_keys = (
        df.dropna(subset=key_columns).groupBy(*key_columns).count().filter("count > 1")
    )
    violation = _build_violation_struct(
        ",".join(key_columns), "unique", coalesce(F.sum("count"), lit(0))
    )
    return duplicate_keys.agg(violation.alias("finding")).select("finding.*")


def _build_violation_struct(column_name: str, rule: str, n_rows: Column) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        lit(rule).alias("rule"),
        n_rows.alias("n_rows"),
    )
