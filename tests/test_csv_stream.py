"""Tests for CSV streaming: each file version loads exactly once, and a micro-batch reads only its own files."""

import os

import pytest

from deedhouse.plans import csv_load
from deedhouse.plans.csv_load import load_csv_folder, merge_files
from deedhouse.plans.sales_load import LoadOptions
from deedhouse.schemas import (
    AMOUNT_ERRORS,
    DIM_PARCEL,
    FACT_SALES,
    LOADED_FILES,
    SALES_UPLOAD,
)
from deedhouse.sources.csv_folder import FileVersion, list_files
from deedhouse.sources.folders import Folder
from deedhouse.streaming.file_versions import FileVersionDataSource
from tests.building import row_multiset


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "arriving 100% é+").mkdir()
    return tmp_path / "arriving 100% é+"


@pytest.fixture
def deliver(folder):
    """Return a function that atomically writes a file to the folder, advancing the mtime by one second per call."""
    mtimes = iter(range(1, 1000))

    def write_atomically(name, *records):
        temp_file = folder / ".draft"
        temp_file.write_text("\n".join(["header", *records]))
        os.utime(temp_file, (next(mtimes) + 0.1234,) * 2)
        (folder / name).parent.mkdir(exist_ok=True)
        temp_file.replace(folder / name)

    return write_atomically


def test_file_rewritten_between_listing_and_reading_loads_once(
    spark, warehouse, folder, deliver
):
    deliver("sales.csv", "1,t,OLD,,,10,")
    listed_versions = [
        FileVersion(*row) for row in list_files(spark, str(folder)).collect()
    ]
    deliver("sales.csv", "1,t,NEW,,,10,")
    with warehouse.transaction("late") as transaction:
        merge_files(transaction, listed_versions, LoadOptions())
    load_csv_folder(spark, str(folder), warehouse.location)
    assert row_multiset(warehouse.read(FACT_SALES), "owner_name") == {("NEW",): 1}


def test_file_rewritten_during_read_is_logged_and_not_partially_loaded(
    spark, warehouse, folder, deliver, monkeypatch, caplog
):
    def rewrite_after_planning(records, original_check=csv_load.check_csv_records):
        deliver("sales.csv", "1,t,NEW,,,10,", "1,t,NEWER,,,10,")
        return original_check(records)

    deliver("other.csv", "1,t,OTHER,,,10,")
    deliver("sales.csv", "1,t,OLD,,,10,")
    with monkeypatch.context() as patch:
        patch.setattr(csv_load, "check_csv_records", rewrite_after_planning)
        assert load_csv_folder(spark, str(folder), warehouse.location) == 1
    assert "sales.csv was rewritten" in caplog.text
    assert load_csv_folder(spark, str(folder), warehouse.location) == 1
    assert row_multiset(warehouse.read(FACT_SALES), "owner_name") == {
        ("OTHER",): 1,
        ("NEW",): 1,
        ("NEWER",): 1,
    }
    assert row_multiset(
        warehouse.read(LOADED_FILES).filter("digest IS NULL"), "file_id"
    ) == {(2,): 1}


def test_multi_pass_folder_load_matches_single_pass(
    spark, warehouse, folder, deliver, monkeypatch
):
    monkeypatch.setattr(csv_load, "FILES_PER_PASS", 2)
    for name in "cba":
        deliver(f"{name}.csv", f"1,t,{name},,1/1/2020,10,", "1,t,UNDATED,,,10,")
    assert load_csv_folder(spark, str(folder), warehouse.location) == 3
    assert row_multiset(warehouse.read(FACT_SALES), "owner_name") == {
        ("a",): 1,
        ("UNDATED",): 3,
    }
    assert warehouse.read(SALES_UPLOAD).count() == 6


def test_source_matches_spark_listing_and_emits_only_new_versions(
    spark, folder, deliver
):
    reader = FileVersionDataSource(
        {"folder": Folder(spark, str(folder)).uri}
    ).streamReader(None)
    offsets = [reader.initialOffset()]

    def read_next_batch():
        offsets.append(reader.latestOffset())
        return {
            row
            for partition in reader.partitions(*offsets[-2:])
            for row in reader.read(partition)
        }

    for name in ("a.csv", "deep/B.CSV", "notes.txt", "_drafts/c.csv", ".d.csv"):
        deliver(name)
    (folder / "empty.csv").touch()
    first_batch = read_next_batch()
    assert len(first_batch) == 2 and first_batch == set(
        row_multiset(list_files(spark, str(folder)))
    )
    assert not read_next_batch() and offsets[-1] == offsets[-2]
    deliver("a.csv")
    assert [path.rpartition("/")[2] for path, _, _ in read_next_batch()] == ["a.csv"]
    deliver("_exports/000001")
    assert len(read_next_batch()) == 2


def test_small_files_are_packed_into_fewer_tasks(spark, warehouse, folder, settings):
    settings({"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"})
    sc = spark.sparkContext
    n_files = 40 * sc.defaultParallelism
    tracker = sc.statusTracker()
    for n in range(n_files):
        (folder / f"{n}.csv").write_text(f"header\n{n},t,LEE,,,10,")
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        assert load_csv_folder(spark, str(folder), warehouse.location) == n_files
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small files"))
    stages = filter(
        None,
        [tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds],
    )
    assert max(stage.numTasks for stage in stages) < n_files / 2
    assert warehouse.read(FACT_SALES).count() == n_files
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
