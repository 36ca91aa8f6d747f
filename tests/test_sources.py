"""Tests for CSV sources, databases and scratch directories."""

import csv
import io
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from deedhouse.operators.records import filter_valid
from deedhouse.schemas import (
    CSV_HEADER,
    DIM_PARCEL,
    FACT_SALES,
    SALE_COLUMNS,
    SALES_FILES,
    SALES_UPLOAD,
)
from deedhouse.sources import csv_files
from deedhouse.sources.csv_folder import FileVersion, list_files, read_csv_records
from deedhouse.sources.folders import Folder, materialize, scratch_path
from tests.building import row_multiset, sale, staged

# Synthetic values that CSV readers and writers are likely to mishandle.
EDGE_CASE_TEXTS = [
    " a ",
    "\ta",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\n",
    "\n\n",
]
EDGE_CASE_TEXTS += ["\\", '\\"', "#a"]
EDGE_CASE_TEXTS += [
    "é🏠",
    "null",
    " ",
    "\0",
    "a\0b",
    "a\x85\u2028b",
    "\ufeffa",
    "x" * 50_000,
]


def read_folder_records(spark, folder, **read_options):
    files = [FileVersion(*row) for row in list_files(spark, folder).collect()]
    return read_csv_records(spark, files, **read_options).select("file_name", "record")


def checked_records(frame, csv_text):
    files_df = frame(
        SALES_FILES, [{"file_id": 1, "file_name": "a.csv", "csv_text": csv_text}]
    )
    return csv_files.check_csv_records(csv_files.split_csv_records(files_df))


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text('a ,"\\\r\né', min_size=1), min_size=20),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_writer_output_round_trips(frame, owners, line_ending):
    buffer = io.StringIO()
    records = [[name, "t", name, "", "", "", name] for name in owners]
    csv.writer(buffer, lineterminator=line_ending).writerows([CSV_HEADER, *records])
    valid_df = filter_valid(checked_records(frame, buffer.getvalue())).select(
        "parcel_id", "owner_name", "land_use_description"
    )
    assert sorted(map(tuple, valid_df.collect())) == sorted(
        (name,) * 3 for name in owners
    )


def test_invalid_record_does_not_affect_other_records(frame):
    lines = [
        "",
        "header",
        "1,t,,,,,",
        "2,t,,,,",
        "3,t,,,,,,",
        ",t,,,,,",
        '4,"",,,,,',
        "5,t,,,2/30/2020,,",
        " ",
    ]
    lines += ['6,t,5" PIPE,,,,', "7,t,,,,,"]
    assert dict(
        row_multiset(
            checked_records(frame, "\r\n".join(lines)), "parcel_id", "problem"
        ).keys()
    ) == {
        **dict.fromkeys(["1", "6", "7"]),
        **dict.fromkeys(["2", "3", " "], "bad_width"),
        **dict.fromkeys([None, "4"], "missing_id"),
        "5": "bad_date",
    }


def test_split_read_of_large_files_matches_whole_file_read(spark, tmp_path, settings):
    rng = random.Random(2)
    for name in ("a.csv", "b.csv"):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            file.write('\r\n"two\nlines",header\n')
            for n in range(400):
                line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n"])
                csv.writer(file, lineterminator=line_ending).writerow(
                    [n, *rng.choices(EDGE_CASE_TEXTS[:-1], k=3)]
                )
    whole_file_records = row_multiset(read_folder_records(spark, str(tmp_path)))
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    assert whole_file_records.total() == 800
    assert (
        row_multiset(read_folder_records(spark, str(tmp_path), whole_file_bytes=100))
        == whole_file_records
    )


def test_split_read_with_unbalanced_quotes_matches_whole_file_read(
    spark, tmp_path, settings
):
    rng = random.Random(4)
    tokens = ['"', '"', '""', ",", ",", "a", "5", "\n", "\n", "\r\n", "\r"]
    for n in range(60):
        (tmp_path / f"{n}.csv").write_bytes(
            "".join(rng.choices(tokens, k=rng.randint(1, 300))).encode()
        )
    (tmp_path / "marked.csv").write_bytes(
        '\ufeff"two\nlines"\n1,5" PIPE\n2,"never closed\n3,""\n4'.encode()
    )
    whole_file_records = row_multiset(read_folder_records(spark, str(tmp_path)))
    assert sorted(
        record for name, record in whole_file_records if "marked" in name
    ) == ['1,5" PIPE', '2,"never closed', '3,""', "4"]
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert (
        row_multiset(read_folder_records(spark, str(tmp_path), whole_file_bytes=0))
        == whole_file_records
    )


def test_export_round_trips_through_all_readers(spark, frame, tmp_path):
    rows = staged(
        *[sale(text, owner=text, land_use_description=text) for text in EDGE_CASE_TEXTS]
    )
    export_dir = csv_files.export_sales(frame(SALES_UPLOAD, rows), str(tmp_path))
    expected = {(text,) * 3: 1 for text in EDGE_CASE_TEXTS}
    columns = ("parcel_id", "owner_name", "land_use_description")
    assert (
        row_multiset(csv_files.read_export(spark, str(tmp_path)), *columns) == expected
    )
    assert (
        row_multiset(
            csv_files.check_csv_records(read_folder_records(spark, export_dir)),
            *columns,
        )
        == expected
    )

    records = []
    for path in Path(urlparse(export_dir).path).glob("*.csv"):
        header, *data_rows = csv.reader(
            io.StringIO(path.read_bytes().decode(), newline="")
        )
        assert tuple(header) == CSV_HEADER
        records += data_rows
    assert sorted(record[2] for record in records) == sorted(EDGE_CASE_TEXTS)


def test_export_overwrites_previous_export_and_leaves_blanks_unquoted(
    spark, frame, tmp_path
):
    with pytest.raises(FileNotFoundError):
        csv_files.read_export(spark, str(tmp_path))
    csv_files.export_sales(frame(SALES_UPLOAD, staged(sale("old"))), str(tmp_path))
    blank_sale = {
        **dict.fromkeys(SALE_COLUMNS, ""),
        "sales_date": date(2020, 1, 5),
        "owner_name": None,
    }
    export_dir = csv_files.export_sales(
        frame(SALES_UPLOAD, staged(blank_sale)), str(tmp_path)
    )
    assert row_multiset(csv_files.read_export(spark, str(tmp_path))) == {
        (None, None, None, None, "01/05/2020", None, None): 1
    }
    assert any(
        ",,,,01/05/2020,,\n" in path.read_text()
        for path in Path(urlparse(export_dir).path).glob("*.csv")
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_numbered_files_are_counted_and_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for n in range(10):
        assert folder.count_numbered("v/{}") == n
        folder.publish_text(f"v/{n + 1}", f"é{n}")
    with pytest.raises(FileExistsError):
        folder.publish_text("v/3", "other")
    assert folder.read_text("v/3") == "é2"
