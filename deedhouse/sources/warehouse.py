"""A warehouse of plain Parquet folders with atomic multi-table commits.

Spark writes every change to new folders, one per non-empty partition. A small JSON manifest per version lists each
table's folders and the finished jobs; publishing the manifest is the commit. An interrupted job leaves nothing visible,
stored files are never overwritten or deleted, and every read is a plain scan. Only one writer at a time is supported.
"""

import json
import re
from collections.abc import Callable, Container, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedhouse.schemas import Table, ddl
from deedhouse.sources.folders import RANDOM_SUFFIX_LENGTH, Folder
from deedhouse.sources.layout import table_writer

_VERSION_FILE = "_versions/{:012d}.json"
_WRITTEN_FOLDER = re.compile(r"\w+/(?P<version>\d+)-\w+/part=(?P<part>-?\d+)")


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of the failed job's changes are visible, and it is safe to retry."""


class Snapshot:
    """A read-only view of the tables as of one version."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self._folder = folder
        self.location = folder.uri
        self.version = folder.count_numbered(_VERSION_FILE)
        manifest = (
            json.loads(folder.read_text(_VERSION_FILE.format(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, list[str]] = manifest["folders"] if manifest else {}
        self._jobs: dict[str, int] = manifest.get("jobs", {})

    def has_table(self, table: Table) -> bool:
        return table.name in self._tables

    def has_finished(self, job: str, step: int = 0) -> bool:
        """Return whether the job has committed this step. A stream is one job, with a step per micro-batch."""
        return self._jobs.get(job, -1) >= step

    def read(
        self, table: Table, lineage: bool = False, parts: Container[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally with its lineage columns. A missing table reads as empty.

        If `parts` is given, other partitions are pruned. Attached data is unpartitioned and is always read.
        """
        df = self._scan(table, self.folders(table, parts))
        return df if lineage else df.select(*table.columns)

    def unused_folders(self) -> list[str]:
        """Return table folders not in this version: superseded, orphaned by an interrupted job, or not yet committed."""
        referenced = {folder for folders in self._tables.values() for folder in folders}
        all_folders = self._folder.matching(
            f"*/[0-9]*-{'[0-9a-f]' * RANDOM_SUFFIX_LENGTH}/part=*"
        )
        return [
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def folders(self, table: Table, parts: Container[int] | None = None) -> list[str]:
        def matches_partition_filter(folder: str) -> bool:
            match = _WRITTEN_FOLDER.fullmatch(folder)
            return parts is None or not match or int(match["part"]) in parts

        return list(filter(matches_partition_filter, self._tables.get(table.name, [])))

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) `{name}`"
                for name, dtype in table.stored_types.items()
            )
            return self.spark.sql(f"SELECT {nulls} WHERE false")
        paths = [
            folder if urlparse(folder).scheme else f"{self.location}/{folder}"
            for folder in folders
        ]
        return self.spark.read.schema(ddl(table.stored_types)).parquet(*paths)


class Transaction(Snapshot):
    """Uncommitted changes, visible to this transaction immediately and to other readers atomically on commit.

    `append` and `replace` return the rows read back from the written files, so later steps avoid recomputing them.
    """

    def __init__(self, spark: SparkSession, folder: Folder, job: str):
        super().__init__(spark, folder)
        self.job = job
        self._appended_to: set[Table] = set()

    def create(self, table: Table) -> None:
        """Create a table with one empty file that holds its schema."""
        writer = self._scan(table, []).write
        self._tables[table.name] = self._write_folders(
            table, lambda path: writer.parquet(f"{path}/part=0")
        )

    def append(
        self, table: Table, df: DataFrame, n_tasks: int | None = None
    ) -> DataFrame:
        """Append rows, dropping columns the table does not store and filling missing lineage columns with null.

        Spark assigns partitions to tasks by size, so without `n_tasks` one task would write all files of a small batch.
        """
        folders = self._write(table, df.withColumn("job", lit(self.job)), n_tasks)
        self._tables[table.name] = self.folders(table) + folders
        self._appended_to.add(table)
        return self._scan(table, folders)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from the table's current contents."""
        self.clear(table)
        return self.append(table, df)

    def clear(self, table: Table) -> None:
        self._tables[table.name] = []

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet data in the table without copying it. The attached files are never modified."""
        uri = Folder(self.spark, path).uri
        if uri not in self.folders(table):
            self._tables[table.name] = [*self.folders(table), uri]

    def keep(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        folders: list[str] | None = None,
    ) -> None:
        """Rewrite a table, or only the given `folders`, with the rows that `transform` returns, preserving lineage."""
        if replaced := set(self.folders(table) if folders is None else folders):
            written = self._write(table, transform(self._scan(table, sorted(replaced))))
            self._tables[table.name] = [
                folder for folder in self.folders(table) if folder not in replaced
            ] + written

    def gather_recent(self, n_versions: int) -> None:
        """In each table appended to, compact the last `n_versions` (this one included) into one folder per partition."""
        for table in self._appended_to:
            matches = filter(None, map(_WRITTEN_FOLDER.fullmatch, self.folders(table)))
            recent_folders = [
                match[0]
                for match in matches
                if self.version + 1 - int(match["version"]) < n_versions
            ]
            self.keep(table, lambda df: df.hint("rebalance"), recent_folders)

    def commit(self, step: int) -> None:
        """Publish the changes as the next version, or discard them if the job has already committed this step."""
        if self.has_finished(self.job, step):
            return
        manifest = {"folders": self._tables, "jobs": self._jobs | {self.job: step}}
        try:
            self._folder.publish_text(
                _VERSION_FILE.format(self.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"the warehouse changed while {self.job} was running"
            ) from exc

    def _write(
        self, table: Table, df: DataFrame, n_tasks: int | None = None
    ) -> list[str]:
        missing = set(table.columns) - set(df.columns)
        if missing:
            raise ValueError(
                f"rows for {table.name} lack the columns {sorted(missing)}"
            )
        return self._write_folders(
            table,
            table_writer(
                table, _conform_to_schema(df, table.stored_types), n_tasks
            ).parquet,
        )

    def _write_folders(self, table: Table, write: Callable[[str], None]) -> list[str]:
        return self._folder.write_new(
            f"{table.name}/{self.version + 1:06d}", write, "part=*"
        )


class Warehouse:
    """A warehouse located on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.uri

    def exists(self) -> bool:
        return self._folder.has(_VERSION_FILE.format(1))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self._folder)

    def read(self, table: Table, lineage: bool = False) -> DataFrame:
        return self.snapshot().read(table, lineage)

    def has_finished(self, job: str, step: int = 0) -> bool:
        return self.snapshot().has_finished(job, step)

    @contextmanager
    def transaction(self, job: str, step: int = 0) -> Iterator[Transaction]:
        """Commit the block's changes and record the job as finished, unless the block raises."""
        transaction = Transaction(self.spark, self._folder, job)
        yield transaction
        transaction.commit(step)


def new_job_name(prefix: str) -> str:
    """Generate a unique job name so the run is not treated as a replay of an earlier one."""
    return f"{prefix}-{uuid4().hex[:RANDOM_SUFFIX_LENGTH]}"


def _conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({columns.get(name, 'NULL')} AS {dtype}) `{name}`"
            for name, dtype in types.items()
        ]
    )
