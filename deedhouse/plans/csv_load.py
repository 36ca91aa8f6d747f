"""Bulk-load sales CSV files through the staging table."""

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from deedhouse.operators.numbering import highest
from deedhouse.operators.records import filter_valid
from deedhouse.operators.sales import with_sale_problems
from deedhouse.plans.jobs import already_ran, begin_next_run
from deedhouse.plans.sales_load import LoadOptions, RejectedRowsError, merge_sales
from deedhouse.schemas import LOADED_FILES, SALE_COLUMNS, SALES_UPLOAD
from deedhouse.session import run_concurrently
from deedhouse.sources.csv_files import check_csv_records, build_record_rejects
from deedhouse.sources.csv_folder import (
    VERSION_COLUMNS,
    FileVersion,
    list_files,
    small_file_scan_config,
    read_csv_records,
    find_modified_files,
    exclude_superseded_exports,
)
from deedhouse.sources.folders import materialize
from deedhouse.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# Maximum files read per pass. Bounds the path list used in query planning and broadcast.
FILES_PER_PASS = 100_000
# Deduplication within a file keeps the record with the smallest field values, so it is independent of row order.
_FIELD_ORDER = tuple(
    "date_text" if column == "sales_date" else column for column in SALE_COLUMNS
)


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    options: LoadOptions | None = None,
    job: str | None = None,
) -> int:
    """Load the folder's new CSV files into the warehouse at `location`, and return the number of files loaded.

    Each file is a separate batch, in path order, though many are loaded in one pass. The `loaded_files` table is
    committed with the sales, so a later or restarted run loads only what is not recorded there: new paths, and known
    paths with changed records. Files with unchanged size and modification time are not opened. If `job` has already
    finished, nothing is loaded, even if there are new files.
    """
    warehouse = Warehouse(spark, location)
    options = options or LoadOptions()
    if job and already_ran(warehouse, job):
        return 0
    with begin_next_run(warehouse, job or "csv-load") as transaction:
        n_files = 0
        for files in batched(
            find_new_files(list_files(spark, folder), transaction, ["file_name"]),
            FILES_PER_PASS,
        ):
            n_files += merge_files(
                transaction,
                files,
                options,
                skip_unchanged=True,
                keep_staged=n_files > 0,
            )
    log.info("%d new files in %s", n_files, folder)
    return n_files


def find_new_files(
    file_listing: DataFrame, snapshot: Snapshot, order: Sequence[str]
) -> Iterator[FileVersion]:
    """Return the file versions not yet in `loaded_files`, sorted by `order` and fetched one partition at a time."""
    new_files = file_listing.join(
        snapshot.read(LOADED_FILES), VERSION_COLUMNS, "left_anti"
    ).orderBy(*order)
    with small_file_scan_config(snapshot.spark):
        return exclude_superseded_exports(
            snapshot.spark, map(FileVersion._make, new_files.toLocalIterator())
        )


def merge_files(
    transaction: Transaction,
    files: Sequence[FileVersion],
    options: LoadOptions,
    skip_unchanged: bool = False,
    keep_staged: bool = False,
) -> int:
    """Load each file as one batch, in the order given, and return the number loaded. No other file is opened.

    With `skip_unchanged`, a file whose records were already loaded from the same path is only recorded in
    `loaded_files`. The staging table is overwritten, unless `keep_staged` is set to append to an earlier pass.

    A file that is overwritten before the read completes may mix records from two batches, so it is skipped entirely.
    It is logged as a warning and recorded with a null `digest`, and a later run loads its new version.
    """
    spark = transaction.spark
    loaded_files = transaction.read(LOADED_FILES)
    last_id = (
        highest("file_id", loaded_files) if transaction.has_table(LOADED_FILES) else 0
    )
    file_rows = [
        {"file_id": file_id, **file._asdict()}
        for file_id, file in enumerate(files, last_id + 1)
    ]
    file_listing = spark.createDataFrame(pa.Table.from_pylist(file_rows))
    with small_file_scan_config(spark):
        records = read_csv_records(spark, files).join(
            broadcast(file_listing), VERSION_COLUMNS
        )
        hashed = records.select("file_id", "record", xxhash64("record").alias("hash"))
        validated = materialize(check_csv_records(hashed))

    # A sum of hashes can be aggregated across input splits. Like the load itself, it is independent of record order.
    digests = validated.groupBy("file_id").agg(
        F.sum(col("hash").cast("decimal(38,0)")).cast("string").alias("digest")
    )
    manifest = file_listing.join(digests, "file_id", "left").fillna("0", ["digest"])
    superseded_ids = _find_superseded_file_ids(spark, files, last_id + 1)
    n_files = len(files) - len(superseded_ids)
    if superseded_ids:
        is_current = ~col("file_id").isin(superseded_ids)
        validated, manifest = validated.filter(is_current), manifest.withColumn(
            "digest", when(is_current, col("digest"))
        )
    if skip_unchanged and last_id:
        changed = materialize(
            manifest.dropna()
            .join(loaded_files, ["file_name", "digest"], "left_anti")
            .select("file_id")
        )
        validated = validated.join(broadcast(changed), "file_id")
        n_files = changed.count()

    staged = to_staging_rows(validated, options.loaded_at)
    rejects = build_record_rejects(with_sale_problems(validated))
    if options.strict and (reject := rejects.first()):
        raise RejectedRowsError(reject, files[reject.source_id - last_id - 1].file_name)
    load_tasks = [
        lambda: merge_sales(
            transaction,
            staged,
            rejects,
            options.loaded_at,
            _FIELD_ORDER,
            separate_batches=True,
        ),
        lambda: stage(transaction, staged, keep_staged),
    ]
    run_concurrently(
        spark,
        *(load_tasks if n_files else []),
        lambda: transaction.append(LOADED_FILES, manifest.coalesce(1)),
    )
    return n_files


def to_staging_rows(validated: DataFrame, staged_at: datetime) -> DataFrame:
    """Convert the valid CSV records to staging rows, using `file_id` as the `batch_id`."""
    return filter_valid(validated).withColumns(
        {"batch_id": col("file_id"), "scraped_at": lit(staged_at)}
    )


def stage(
    transaction: Transaction, staged: DataFrame, keep_staged: bool = False
) -> DataFrame:
    """Overwrite the staging table with the output of `to_staging_rows`, or append to it if `keep_staged` is set."""
    write = transaction.append if keep_staged else transaction.replace
    return write(
        SALES_UPLOAD, staged.withColumn("src_seq", monotonically_increasing_id())
    )


def _find_superseded_file_ids(
    spark: SparkSession, files: Sequence[FileVersion], first_id: int
) -> list[int]:
    modified_files = find_modified_files(spark, files)
    for file in sorted(modified_files):
        log.warning(
            "%s was rewritten before its %d bytes were read; deliver them again",
            file.file_name,
            file.n_bytes,
        )
    return [
        file_id
        for file_id, file in enumerate(files, first_id)
        if file in modified_files
    ]
