import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from deedhouse import Warehouse, build_session
from deedhouse.plans.setup import import_tables
from tests.building import arrow_table
from tests.odd_tables import ALL_TABLES, generate_edge_case_rows, write_tables
from tests.plans import get_executed_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in ALL_TABLES}
    )


@pytest.fixture
def data_folder(tmp_path):
    """Return a function that writes rows, keyed by table, to a data directory. Omitted tables are empty."""
    return lambda rows_by_table: write_tables(
        tmp_path, {table: [] for table in ALL_TABLES} | rows_by_table
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a function that builds a DataFrame from dicts using a table's schema. Omitted columns are null."""
    return lambda table, rows: spark.createDataFrame(
        arrow_table(table, rows), table.schema
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stock(warehouse, frame):
    """Return a function that seeds the warehouse with rows, keyed by table, and returns the warehouse."""

    def seed_warehouse(rows_by_table):
        import_tables(
            warehouse,
            {table: frame(table, rows_by_table[table]) for table in rows_by_table},
            "stock",
        )
        return warehouse

    return seed_warehouse


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_executed_plan(writer._df))
        or original_write(writer, path),
    )
    return plans


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
