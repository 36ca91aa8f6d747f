"""A streaming source that detects both new and overwritten CSV files in a folder.

Spark's file source tracks paths, so it would read a `sales.csv` that is overwritten for every batch only once. This
source tracks the set of file *versions* (path, size, modification time) and uses that set's fingerprint as its offset.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from deedhouse.session import register_module_by_value
from deedhouse.sources.csv_files import EXPORT_POINTERS
from deedhouse.sources.csv_folder import CSV_SUFFIXES, VERSION_SCHEMA
from deedhouse.sources.folders import Folder

register_module_by_value(__name__)

_VERSIONS_PER_TASK = 10_000


def stream_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rows of `list_files`, emitting each file version when it appears.

    Delivery is at-least-once: overwritten contents cannot be replayed, so the first micro-batch after a restart contains
    every current version. The folder must be on a file system that PyArrow can list: local, HDFS, S3 or GCS.
    """
    source_folder = Folder(spark, folder)
    if not source_folder.has("."):
        raise FileNotFoundError(f"there is no folder {folder}")
    spark.dataSource.register(FileVersionDataSource)
    return (
        spark.readStream.format(FileVersionDataSource.name())
        .option("folder", source_folder.uri)
        .load()
    )


class FileVersionDataSource(DataSource):
    def schema(self) -> str:
        return VERSION_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _VersionReader(self.options["folder"])


class _VersionReader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self._folder = folder
        self._latest: set[tuple] = set()
        self._listings: dict[str, set[tuple]] = {}

    def initialOffset(self) -> dict:
        return _offset(set())

    def latestOffset(self) -> dict:
        self._latest = set(self._list_folder())
        return _offset(self._latest)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        previous_versions = self._listings.get(start["fingerprint"], set())
        self._listings = {start["fingerprint"]: previous_versions}
        if end == _offset(self._latest) or end == self.latestOffset():
            self._listings[end["fingerprint"]] = self._latest
        new_versions = self._latest - previous_versions
        # An export's files are only committed once its pointer appears, which may be a micro-batch later.
        if not all(path.endswith(CSV_SUFFIXES) for path, _, _ in new_versions):
            new_versions = self._latest
        files = sorted(
            version for version in new_versions if version[0].endswith(CSV_SUFFIXES)
        )
        return [
            InputPartition(chunk) for chunk in batched(files, _VERSIONS_PER_TASK)
        ] or [InputPartition(())]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return iter(partition.value)

    def _list_folder(self) -> Iterator[tuple]:
        """List export pointers and the CSV files Spark would list, with modification times truncated to milliseconds."""
        fs, root = FileSystem.from_uri(
            quote(self._folder.replace("s3a://", "s3://", 1), safe=":/@")
        )
        for entry in fs.get_file_info(FileSelector(root, recursive=True)):
            path_parts = entry.path.removeprefix(root).strip("/").split("/")
            is_csv = entry.path.endswith(CSV_SUFFIXES) and not any(
                part.startswith(("_", ".")) for part in path_parts
            )
            if (
                entry.is_file
                and entry.size
                and (is_csv or EXPORT_POINTERS in path_parts)
            ):
                yield "/".join(
                    [self._folder, *path_parts]
                ), entry.size, entry.mtime_ns // 1_000_000 * 1000


def _offset(versions: set[tuple]) -> dict:
    return {
        "n_files": len(versions),
        "fingerprint": sha256(repr(sorted(versions)).encode()).hexdigest(),
    }
