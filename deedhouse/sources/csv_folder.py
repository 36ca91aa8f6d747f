"""List the CSV files in a folder and read records from selected files of any size."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import lru_cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    unix_micros,
    url_decode,
    when,
)

from deedhouse.session import default_settings
from deedhouse.sources.csv_files import (
    CLOSES_FIELD,
    OPENS_FIELD,
    ENDS_INSIDE_FIELD,
    split_csv_records,
    is_stale_export,
)
from deedhouse.sources.folders import materialize

# Files up to this size are parsed by one task each, without a shuffle. Larger files are read in splits,
# which produces the same records.
WHOLE_FILE_BYTES = 64 * 1024 * 1024
CSV_SUFFIXES = (".csv", ".CSV")
VERSION_SCHEMA = "file_name string, n_bytes bigint, modified_micros bigint"

_SPLIT_KEY = ["file", "split_start"]
# File open cost used when packing files into partitions. Spark's 4 MB default would create one task per 32 files.
_OPEN_COST_BYTES = 32 * 1024


class FileVersion(NamedTuple):
    """A version of a file, identified by its full path, size and modification time."""

    file_name: str
    n_bytes: int
    modified_micros: int


VERSION_COLUMNS = list(FileVersion._fields)


def small_file_scan_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which listing and scan tasks scale with cores and data size rather than file count."""
    return default_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        },
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `FileVersion` of every non-empty CSV file in a folder, without opening the files."""
    pattern = f"*{{{','.join(CSV_SUFFIXES)}}}"
    listing = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return listing.select(_file_version()).select("file.*")


def find_modified_files(
    spark: SparkSession, files: Sequence[FileVersion]
) -> set[FileVersion]:
    """Return the files modified since they were listed, without opening them. `files` must not be empty."""
    with small_file_scan_config(spark):
        listing = spark.read.load(
            list(map(_escape_glob, files)), "binaryFile", recursiveFileLookup=True
        )
        return set(files) - {
            FileVersion(*file) for (file,) in listing.select(_file_version()).collect()
        }


def exclude_superseded_exports(
    spark: SparkSession, files: Iterable[FileVersion]
) -> Iterator[FileVersion]:
    """Filter out files that belong to a superseded or incomplete export."""
    is_stale = lru_cache(maxsize=1024)(partial(is_stale_export, spark))
    return (file for file in files if not is_stale(file.file_name.rpartition("/")[0]))


def read_csv_records(
    spark: SparkSession,
    files: Sequence[FileVersion],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read one or more files into one row per `record`, skipping headers and empty lines.

    Only the given paths are scanned. Each row includes the file version actually read, which differs from the requested
    version if the file has been rewritten since it was listed.
    """
    small_paths = [
        _escape_glob(file) for file in files if file.n_bytes <= whole_file_bytes
    ]
    large_paths = [
        _escape_glob(file) for file in files if file.n_bytes > whole_file_bytes
    ]
    record_dfs = []
    if small_paths:
        contents = spark.read.text(
            small_paths, wholetext=True, recursiveFileLookup=True
        )
        record_dfs.append(
            split_csv_records(
                contents.select(_file_version(), col("value").alias("csv_text"))
            )
        )
    if large_paths:
        record_dfs.append(
            _records_from_lines(
                spark.read.text(large_paths, lineSep="\n", recursiveFileLookup=True)
            )
        )
    return reduce(DataFrame.unionByName, record_dfs).select("file.*", "record")


def _escape_glob(file: FileVersion) -> str:
    """Escape glob metacharacters in the file's path, since Spark treats every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.file_name)


def _file_version() -> Column:
    """Build a scanned row's `FileVersion` struct. Spark URL-encodes the path but leaves plus signs literal."""
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    values = (
        path,
        col("_metadata.file_size"),
        unix_micros("_metadata.file_modification_time"),
    )
    return struct(
        *[value.alias(name) for value, name in zip(values, VERSION_COLUMNS)]
    ).alias("file")


def _records_from_lines(lines: DataFrame) -> DataFrame:
    """Reassemble CSV records from lines.

    A line that starts inside a quoted field is appended to the previous line, provided the field is eventually closed.
    """
    split_start = col("_metadata.file_block_start").alias("split_start")
    position = struct(split_start, monotonically_increasing_id().alias("line")).alias(
        "place"
    )
    indexed_lines = materialize(
        lines.select(_file_version(), split_start, position, col("value").alias("text"))
    )
    file_bounds = indexed_lines.groupBy("file").agg(
        F.min(when(~col("text").isin("", "\r"), col("place"))).alias("header"),
        F.max(when(col("text").rlike(CLOSES_FIELD), col("place"))).alias(
            "last_closing"
        ),
    )
    flagged_lines = (
        _with_quote_states(indexed_lines)
        .join(materialize(file_bounds), "file")
        .selectExpr(
            *indexed_lines.columns,
            "header",
            "starts_inside AND coalesce(place <= last_closing, false) AS follows",
            "ends_inside AND coalesce(place < last_closing, false) AS goes_on",
        )
    )
    single_line = flagged_lines.filter(
        "NOT follows AND NOT goes_on AND place > header"
    ).select("file", "text")
    record_start = when(~col("follows"), col("place"))
    fragments = _with_preceding_max(
        flagged_lines.filter("follows OR goes_on"), "start", record_start
    )
    fragments = fragments.withColumn("start", coalesce(record_start, "start"))
    sorted_lines = sort_array(collect_list(struct("place", "text")))
    multiline = (
        fragments.filter("start > header")
        .groupBy("file", "start")
        .agg(array_join(sorted_lines.text, "\n"))
    )
    records = single_line.union(multiline.drop("start")).withColumn(
        "record", regexp_replace("text", r"\r\z", "")
    )
    return records.filter(col("record") != "").select("file", "record")


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add `starts_inside` and `ends_inside` flags for whether each line starts and ends inside a quoted field.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. A line's starting state is therefore
    the state after the last reset, flipped once for each toggle since.
    """
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    toggles_state = if_outside & ~if_inside
    end_states = {
        "if_outside": col("text").rlike(OPENS_FIELD),
        "if_inside": col("text").rlike(ENDS_INSIDE_FIELD),
    }
    with_toggle_count = _with_preceding_count(
        lines.withColumns(end_states), "n_swaps", toggles_state
    )
    is_toggled = col("n_swaps") % 2 == 1
    reset_state = when(
        if_outside == if_inside,
        struct("place", (if_inside != is_toggled).alias("unswapped")),
    )
    with_last_reset = _with_preceding_max(with_toggle_count, "fixed", reset_state)
    starts_inside = coalesce("fixed.unswapped", lit(False)) != is_toggled
    ends_inside = when(starts_inside, if_inside).otherwise(if_outside)
    return with_last_reset.withColumns(
        {"starts_inside": starts_inside, "ends_inside": ends_inside}
    )


def _with_preceding_count(lines: DataFrame, name: str, condition: Column) -> DataFrame:
    """Add a running count of the preceding lines in the file that satisfy `condition`."""
    counts = _aggregate_preceding_lines(lines, condition.cast("bigint"), F.sum).fillna(
        0, ["in_split", "in_earlier_splits"]
    )
    return counts.select(
        *lines.columns, (col("in_split") + col("in_earlier_splits")).alias(name)
    )


def _with_preceding_max(lines: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the running maximum of `value` over the preceding lines in the file."""
    return _aggregate_preceding_lines(lines, value, F.max).select(
        *lines.columns, greatest("in_split", "in_earlier_splits").alias(name)
    )


def _aggregate_preceding_lines(
    lines: DataFrame, value: Column, aggregate: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate preceding lines within each split and across splits, so that no task has to process a whole file."""

    def preceding_window(order_by: str, *partition_by: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    lines = materialize(lines)
    splits = lines.groupBy(*_SPLIT_KEY).agg(aggregate(value).alias("whole"))
    across_splits = (
        aggregate(col("whole"))
        .over(preceding_window("split_start", "file"))
        .alias("in_earlier_splits")
    )
    in_split = aggregate(value).over(preceding_window("place", *_SPLIT_KEY))
    return lines.join(splits.select(*_SPLIT_KEY, across_splits), _SPLIT_KEY).withColumn(
        "in_split", in_split
    )
