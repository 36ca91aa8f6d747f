"""Hadoop file system helpers, and scratch space shared by all executors."""

import tempfile
from bisect import bisect_left
from collections.abc import Callable
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
RANDOM_SUFFIX_LENGTH = 12
# Write option that skips the _SUCCESS marker, for folders that are only exposed to readers once complete.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
# Rename overwrites the target on some file systems. This lock only serializes threads within one application.
_RENAME_LOCK = Lock()


class Folder:
    """File system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(str(path))
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self.uri, name))

    def count_numbered(self, name_format: str) -> int:
        """Count entries numbered consecutively from 1, using exponential search to avoid listing the folder."""
        upper = 1
        while self.has(name_format.format(upper)):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda n: not self.has(name_format.format(n)),
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, relative to this folder."""
        statuses = self._files.globStatus(self._path(self.uri, pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self.uri, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._path(self.uri, f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            published = not self.has(name) and self._files.rename(
                temp_path, self._path(self.uri, name)
            )
        if not published:
            error_type = FileExistsError if self.has(name) else OSError
            raise error_type(f"cannot create {self.uri}/{name}")

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Change the suffix of non-empty part files, since Spark writers always use their format's own extension."""
        for status in self._files.globStatus(
            self._path(self.uri, f"part-*{old_suffix}")
        ):
            target_path = self._path(
                self.uri,
                status.getPath().getName().removesuffix(old_suffix) + new_suffix,
            )
            if status.getLen() and not self._files.rename(
                status.getPath(), target_path
            ):
                raise OSError(f"cannot create {target_path.toString()}")

    def write_new(
        self, prefix: str, write: Callable[[str], None], pattern: str
    ) -> list[str]:
        """Call `write` with a unique subfolder path, and return the subfolder's entries that match a glob.

        The subfolder is deleted if nothing matches.
        """
        name = f"{prefix}-{uuid4().hex[:RANDOM_SUFFIX_LENGTH]}"
        write(f"{self.uri}/{name}")
        entries = self.matching(f"{name}/{pattern}")
        if not entries:
            self._files.delete(self._path(self.uri, name), True)
        return entries

    def temporary_subfolder(self) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        subfolder = self._path(self.uri, f"deedhouse-{uuid4().hex}")
        self._files.mkdirs(subfolder)
        self._files.deleteOnExit(subfolder)
        return subfolder.toString()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared folder. Its contents are deleted when the application exits."""
    return f"{_application_folder(spark, _shared_folder(spark))}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back, using `spark` if given or else its own session.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.options(**NO_SUCCESS_FILE).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


@cache
def _application_folder(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).temporary_subfolder()
