"""Helpers for comparing Spark results with reference SQL run by DuckDB over the same Parquet files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count.

    Row order is ignored and doubles are compared with a tolerance.
    """
    actual = _to_utc(result_df.toArrow())
    expected = _to_utc(run_sql(sql, data_dir))
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        (name, utc_type if pa.types.is_timestamp(dtype) else dtype)
        for name, dtype in _columns(table)
    ]
    return table.cast(pa.schema(columns))


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*[column.to_pylist() for column in sorted_table.columns])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
