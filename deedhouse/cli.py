"""The command line: `python -m deedhouse COMMAND ...`, or `deedhouse/__main__.py` under `spark-submit`."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from deedhouse.catalog import find_queries, get_stored_tables
from deedhouse.extract.site import owner_histories
from deedhouse.matching.owners import resolve_owners
from deedhouse.operators.search import Backfill, StreetSearch
from deedhouse.plans.csv_load import load_csv_folder
from deedhouse.plans.enrichment import enrich
from deedhouse.plans.page_loads import backfill_years, load_street
from deedhouse.plans.refresh import (
    refresh_from_csv,
    refresh_street,
    refresh_warehouse,
    refresh_years,
)
from deedhouse.plans.release import release_truncated_sales
from deedhouse.plans.repair import repair_warehouse
from deedhouse.plans.requests import enrich_parcels
from deedhouse.plans.sales_load import LoadOptions, RejectedRowsError, load_staged_sales
from deedhouse.plans.screening import validate_inputs
from deedhouse.plans.setup import (
    compact_tables,
    import_tables,
    set_up_warehouse,
    store_pages,
)
from deedhouse.schemas import (
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    HISTORY_STAGING,
    SALES_UPLOAD,
    WAREHOUSE_TABLES,
)
from deedhouse.session import build_session
from deedhouse.sources.csv_files import export_sales
from deedhouse.sources.database import Database
from deedhouse.sources.parcel_index import find_unused_indexes
from deedhouse.sources.pending import DETAIL_KINDS, pending_counts
from deedhouse.sources.tables import (
    attach_tables,
    read_parquet,
    read_table,
    stream_parquet,
)
from deedhouse.sources.warehouse import Warehouse, new_job_name
from deedhouse.streaming import pages as page_streams
from deedhouse.streaming import sales as sale_streams

log = logging.getLogger(__name__)

# Each streaming job with the tables whose files it reads.
STREAMING_JOBS = {
    "ingest-sales": (sale_streams.ingest_sales, [SALES_UPLOAD]),
    "distinct-sales": (sale_streams.deduplicate_sales, [SALES_UPLOAD]),
    "monthly-totals": (sale_streams.total_by_month, [SALES_UPLOAD]),
    "load-quality": (sale_streams.watch_load_quality, [SALES_UPLOAD]),
    "current-owners": (sale_streams.track_current_owners, [SALES_UPLOAD]),
    "enrich-sites": (page_streams.enrich_sites, [CAPTURED_PAGES]),
    "capture-bursts": (page_streams.log_capture_bursts, [CAPTURED_PAGES]),
    "sale-page-matches": (
        page_streams.match_sales_to_pages,
        [SALES_UPLOAD, CAPTURED_PAGES],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Mistakes in arguments, paths or strictly loaded data end it with a one-line message."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _validate_args(args)
    except ValueError as mistake:
        parser.error(str(mistake))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("deedhouse").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (RejectedRowsError, FileNotFoundError) as failure:
        parser.exit(1, f"{parser.prog}: {failure}\n")
    except AnalysisException as failure:
        if failure.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.exit(1, f"{parser.prog}: {failure}\n")


def _validate_args(args: Namespace) -> None:
    """Refuse bad arguments before Spark is started."""
    if args.run is _load_street:
        StreetSearch.parse(args.street, args.start, args.end)
    elif args.run is _backfill:
        Backfill(args.first_year, args.last_year, args.initials)
    elif args.run is _stream and len(args.folders) != len(
        tables := STREAMING_JOBS[args.name][1]
    ):
        raise ValueError(
            f"{args.name} reads one folder each of: {', '.join(table.name for table in tables)}"
        )
    elif args.run is _query and args.name not in find_queries():
        raise ValueError(
            f"there is no query {args.name}; choose from {', '.join(sorted(find_queries()))}"
        )
    elif args.run is _query and args.parcels and not _takes_parcel_ids(args.name):
        raise ValueError(
            f"--parcels is for {', '.join(filter(_takes_parcel_ids, find_queries()))}"
        )


def _takes_parcel_ids(query: str) -> bool:
    return "parcel_ids" in inspect.signature(find_queries()[query]).parameters


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the tables that a warehouse lacks, and optionally move existing data in."""
    warehouse = set_up_warehouse(spark, args.warehouse)
    if args.copy:
        rows = {
            table: read_table(spark, args.copy, table) for table in WAREHOUSE_TABLES
        }
        import_tables(warehouse, rows, f"copy {args.copy}")
    if args.attach:
        attach_tables(warehouse, args.attach, *WAREHOUSE_TABLES)
    if args.pages:
        with warehouse.transaction(new_job_name("attach-pages")) as transaction:
            transaction.attach(CAPTURED_PAGES, args.pages)


def _store_pages(spark: SparkSession, args: Namespace) -> None:
    """Copy new captured pages into the warehouse, where looking up a few parcels skips most of them."""
    store_pages(_open_warehouse(spark, args), _read_pages(spark, args))


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files of a folder that have not been loaded yet."""
    warehouse = _open_warehouse(spark, args)
    options = LoadOptions(strict=args.strict)
    if args.pages:
        refresh_from_csv(
            warehouse,
            args.folder,
            _read_pages(spark, args),
            _get_job_name(args),
            options,
        )
    else:
        load_csv_folder(spark, args.folder, warehouse.location, options, args.job)


def _load_staged(spark: SparkSession, args: Namespace) -> None:
    """Load Parquet files of staged sales as one batch."""
    load_staged_sales(
        _open_warehouse(spark, args),
        _staged(spark, args),
        _get_job_name(args),
        LoadOptions(strict=args.strict),
    )


def _load_street(spark: SparkSession, args: Namespace) -> None:
    """Load the sales of one street search from captured result pages."""
    warehouse = _open_warehouse(spark, args)
    search = StreetSearch.parse(args.street, args.start, args.end)
    csv_destination = args.csv or f"{warehouse.location}/last_search"
    load = refresh_street if args.enrich else load_street
    load(
        warehouse,
        _read_pages(spark, args),
        search,
        csv_destination,
        _get_job_name(args),
        LoadOptions(strict=args.strict),
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the sales of a range of years from captured result pages."""
    warehouse = _open_warehouse(spark, args)
    pages = _read_pages(spark, args)
    job = _get_job_name(args)
    load = refresh_years if args.enrich else backfill_years
    load(
        warehouse,
        pages,
        args.first_year,
        args.last_year,
        job,
        LoadOptions(strict=args.strict),
        args.initials,
    )


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Fill in the details that parcels lack from captured pages."""
    warehouse = _open_warehouse(spark, args)
    pages = _read_pages(spark, args)
    job = _get_job_name(args)
    kinds = [args.kind] if args.kind else DETAIL_KINDS
    if args.parcels:
        enrich_parcels(warehouse, pages, args.parcels, job, kinds=kinds).show(
            len(args.parcels)
        )
    else:
        for kind in kinds:
            enrich(warehouse, pages, kind, job)


def _pending(spark: SparkSession, args: Namespace) -> None:
    """Tell how many parcels are on each work list."""
    for kind, n_parcels in pending_counts(
        _open_warehouse(spark, args).snapshot()
    ).items():
        print(kind, n_parcels)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Move the sales and details that break a unique or foreign key to the quarantine tables."""
    repair_warehouse(spark, _open_warehouse(spark, args).location)


def _release(spark: SparkSession, args: Namespace) -> None:
    """Turn the sales with a cut-off amount into facts, where an owner history tells the price."""
    history = owner_histories(_read_pages(spark, args)) if args.pages else None
    release_truncated_sales(
        spark, _open_warehouse(spark, args).location, history
    ).groupBy("outcome").count().show()


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Add to the rejects all that is wrong in the staged sales and histories, and optionally in captured pages."""
    warehouse = _open_warehouse(spark, args)
    pages = _read_pages(spark, args) if args.pages else None
    added = validate_inputs(
        warehouse,
        warehouse.read(SALES_UPLOAD),
        pages=pages,
        history=warehouse.read(HISTORY_STAGING),
    )
    added.groupBy("source", "reason").count().show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load staged sales, then fill in both kinds of details."""
    inputs = _staged(spark, args), _read_pages(spark, args)
    refresh_warehouse(
        _open_warehouse(spark, args),
        *inputs,
        _get_job_name(args),
        LoadOptions(strict=args.strict),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    start, tables = STREAMING_JOBS[args.name]
    sources = [
        stream_parquet(spark, path, table, args.files_per_batch)
        for path, table in zip(args.folders, tables)
    ]
    start(*sources, _open_warehouse(spark, args), args.every).awaitTermination()


def _stream_csv(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files that arrive in a folder, as a stream."""
    warehouse = _open_warehouse(spark, args)
    stream = sale_streams.ingest_csv_files(
        args.folder, warehouse, args.every, files_per_batch=args.files_per_batch
    )
    stream.awaitTermination()


def _resolve_owners(spark: SparkSession, args: Namespace) -> None:
    """Store which owner each written name means. Owners keep their ids from run to run."""
    resolve_owners(_open_warehouse(spark, args))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the staged sales as CSV files."""
    log.info(
        "exported to %s",
        export_sales(_open_warehouse(spark, args).read(SALES_UPLOAD), args.destination),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the dimension and the facts to a relational database."""
    stored = _open_warehouse(spark, args).snapshot()
    database = Database(
        args.url, json.loads(args.properties.read_text()) if args.properties else {}
    )
    database.publish({table: stored.read(table) for table in (DIM_PARCEL, FACT_SALES)})


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Gather the files that many small loads left behind."""
    compact_tables(_open_warehouse(spark, args), list(get_stored_tables().values()))


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table needs any more. They are safe to remove while no job or reader is running."""
    stored = _open_warehouse(spark, args).snapshot()
    for folder in stored.unused_folders() + find_unused_indexes(stored):
        print(folder)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show or save a table of the warehouse."""
    _write_or_show(
        _open_warehouse(spark, args).read(
            get_stored_tables()[args.table], args.lineage
        ),
        args.output,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or model on a warehouse or a data folder, or a trial of a job on a data folder."""
    given = {"parcel_ids": args.parcels} if args.parcels else {}
    _write_or_show(
        find_queries()[args.name](spark, args.warehouse, **given), args.output
    )


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.exists():
        raise FileNotFoundError(
            f"there is no warehouse at {args.warehouse}; run setup first"
        )
    return warehouse


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    read = read_table if Warehouse(spark, args.pages).exists() else read_parquet
    return read(spark, args.pages, CAPTURED_PAGES)


def _staged(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.staged, SALES_UPLOAD)


def _get_job_name(args: Namespace) -> str:
    job = args.job or new_job_name(args.command)
    log.info("to resume this run after a stop, pass --job %s", job)
    return job


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="deedhouse", description="A property-sales warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    shared = {
        "pages": {
            "help": "Parquet files of captured pages, or a warehouse that holds them"
        },
        "staged": {"help": "Parquet files of staged sales"},
        "--job": {
            "help": "the run's name; what has finished under it is not done again"
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on the first rejected row and change nothing",
        },
        "--output": {
            "help": "write the rows to this new Parquet folder instead of showing the first ones"
        },
        "--enrich": {
            "action": "store_true",
            "help": "afterwards fill in the details that parcels lack",
        },
        "--parcels": {
            "nargs": "+",
            "metavar": "PARCEL_ID",
            "help": "work on these parcels only",
        },
        "--every": {"help": "keep polling at this interval, such as '5 minutes'"},
        "--files-per-batch": {"type": int},
    }

    def add(
        run: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        command.set_defaults(run=run)
        command.add_argument("warehouse", help="the warehouse's location")
        for name in arguments:
            command.add_argument(name, **shared[name])
        return command

    setup = add(_setup)
    setup.add_argument(
        "--pages",
        help="attach a folder of captured pages, for the queries that read them",
    )
    existing = setup.add_mutually_exclusive_group()
    existing.add_argument(
        "--copy", metavar="DATA_DIR", help="copy the eight tables of a data folder"
    )
    existing.add_argument(
        "--attach",
        metavar="DATA_DIR",
        help="use the eight tables of a data folder where they lie",
    )

    add(_store_pages, "pages")

    load_csv = add(_load_csv, "--job", "--strict")
    load_csv.add_argument("folder")
    load_csv.add_argument(
        "--enrich",
        dest="pages",
        help="afterwards fill in missing details from these captured pages",
    )
    add(_load_staged, "staged", "--job", "--strict")

    street = add(_load_street, "pages", "--job", "--strict", "--enrich")
    street.add_argument(
        "street", help="the start of a street name, without a house number"
    )
    street.add_argument("--start", help="yyyy-MM-dd; by default 365 days ago")
    street.add_argument("--end", help="yyyy-MM-dd; by default today")
    street.add_argument(
        "--csv",
        help="where to keep the sales found; by default in the warehouse's folder last_search",
    )

    backfill = add(_backfill, "pages", "--job", "--strict", "--enrich")
    backfill.add_argument("first_year", type=int)
    backfill.add_argument("last_year", type=int)
    backfill.add_argument(
        "--initials",
        default=Backfill.initials,
        help="the first characters of the streets to load",
    )

    add(_enrich, "pages", "--job", "--parcels").add_argument(
        "--kind", choices=DETAIL_KINDS, help="by default both"
    )
    add(_refresh, "staged", "pages", "--job", "--strict")
    add(_pending)

    add(_repair)
    add(_release).add_argument(
        "--pages",
        help="take the prices from these captured pages, not from history staging",
    )
    add(_screen).add_argument("--pages", help="judge these captured pages too")

    stream = add(_stream, "--every", "--files-per-batch")
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument("folders", nargs="+")
    add(_stream_csv, "--every", "--files-per-batch").add_argument("folder")
    add(_resolve_owners)

    add(_export).add_argument("destination")
    publish = add(_publish)
    publish.add_argument("url", help="a JDBC URL")
    publish.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of JDBC properties, such as user and password",
    )

    add(_compact)
    add(_unused)
    show = add(_show, "--output")
    show.add_argument("table", choices=get_stored_tables())
    show.add_argument(
        "--lineage",
        action="store_true",
        help="add the columns that tell where each row came from",
    )
    add(_query, "--output", "--parcels").add_argument("name")
    return parser
