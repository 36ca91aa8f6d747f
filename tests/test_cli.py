"""End-to-end CLI tests, from warehouse setup to reporting."""

import pytest

from deedhouse.cli import main
from deedhouse.schemas import (
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    RESIDENTIAL_DETAILS,
    SALES_UPLOAD,
)
from deedhouse.sources.csv_files import read_export
from tests.building import page


def test_screen_release_and_repair_on_attached_warehouse(warehouse, odd_dir, capsys):
    main(["setup", warehouse.location, "--attach", odd_dir])
    for command, *args, expected_output in [
        ("pending", "residential 12\n"),
        ("screen", "--pages", f"{odd_dir}/captured_pages.parquet", "bad_number"),
        ("release", "unrecovered"),
        ("release", "--pages", f"{odd_dir}/captured_pages.parquet", "unrecovered"),
        ("repair", ""),
        ("show", "quarantined_dim_parcel_residential_details", "orphan"),
    ]:
        main([command, warehouse.location, *args])
        assert expected_output in capsys.readouterr().out


def test_page_queries_require_attached_pages(warehouse, small_dir, capsys):
    main(["setup", warehouse.location, "--attach", small_dir])
    for query, message in [
        ("enrichment_backlog", "not attached"),
        ("load_sales", "is a warehouse"),
    ]:
        with pytest.raises(SystemExit):
            main(["query", warehouse.location, query])
        assert message in capsys.readouterr().err
    main(
        ["setup", warehouse.location, "--pages", f"{small_dir}/captured_pages.parquet"]
    )
    outputs = []
    for location in (warehouse.location, small_dir):
        main(["query", location, "enrichment_backlog"])
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["backfill", "pages", "2021", "2020"], "ascending"),
        (["load-street", "pages", "main", "--start", "01/02/2020"], "yyyy-MM-dd"),
        (["stream", "sale-page-matches", "only-one"], "one folder each"),
        (["query", "nonsense"], "no query"),
        (["show", "dim_parcel"], "no warehouse"),
        (["query", "missing_site"], "does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    warehouse, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        main([arguments[0], warehouse.location, *arguments[1:]])
    assert exc_info.value.code
    assert message in capsys.readouterr().err
