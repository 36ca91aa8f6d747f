"""A content-addressed archive of WARC records that deduplicates payloads across crawls.

One table stores each distinct payload keyed by its SHA-256 hash. Another stores each record's raw headers and the
address of its payload. Addresses are computed from the payload bytes, never read from a header, and are verified when
the tables are joined to reconstruct the records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    pmod,
    raise_error,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from deedhouse.llm.frames import (
    broadcast_if_few,
    large_write_settings,
    materialize_large,
)
from deedhouse.operators.grouping import join_groups
from deedhouse.schemas import Table
from deedhouse.session import default_settings
from deedhouse.sources.warehouse import Warehouse

PAYLOADS = Table("payloads", {"address": "binary", "payload": "binary"})
# `checksum` is a second, independent hash of the record's original payload.
HEADS = Table(
    "heads",
    {"head": "binary", "address": "binary", "checksum": "bigint"},
    lineage={"file": "string", "number": "bigint"},
)


class Archive:
    """A WARC archive on any file system that Spark can write to. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self._tables = Warehouse(spark, location)

    def add(self, records: DataFrame, batch: str) -> None:
        """Atomically append records (`head`, `payload`) as a named batch. Already committed batches are skipped.

        Only new payloads are written. Null heads and payloads are stored as empty bytes, and duplicate records are
        preserved. `file` and `number` are kept if present, other columns are ignored, and empty input adds nothing.
        Each record must fit in a task's memory.
        """
        if self._tables.has_finished(batch):
            return
        records = records.withColumns(
            {name: coalesce(name, lit(b"")) for name in ("head", "payload")}
        )
        records = records.withColumns(
            {"address": _compute_content_address(), "checksum": xxhash64("payload")}
        )
        records = records.drop(
            *[
                name
                for name, dtype in records.dtypes
                if HEADS.lineage.get(name, dtype) != dtype
            ]
        )
        spark = self._tables.spark
        compression_conf = {"spark.sql.parquet.compression.codec": "zstd"}
        with large_write_settings(spark), default_settings(
            spark, compression_conf
        ), self._tables.transaction(batch) as transaction:
            distinct_payloads = records.select(*PAYLOADS.columns).dropDuplicates(
                ["address"]
            )
            transaction.append(
                PAYLOADS,
                distinct_payloads.join(
                    transaction.read(PAYLOADS), "address", "left_anti"
                ),
            )
            transaction.append(HEADS, records)

    def payloads(self) -> DataFrame:
        """Return each distinct `payload` with its `address`, for jobs that only need deduplicated input."""
        return self._tables.read(PAYLOADS)

    def records(
        self, batch: str | None = None, records_per_lane: int = 10_000
    ) -> DataFrame:
        """Reconstruct the records of one or all batches byte for byte, with their `batch`, `file` and `number`.

        A missing or corrupted payload fails the job. To avoid join skew, a payload shared by more than
        `records_per_lane` records is replicated across salt buckets (lanes), so no single task writes all its records.
        """
        snapshot = self._tables.snapshot()
        heads = snapshot.read(HEADS, lineage=True).withColumnRenamed("job", "batch")
        if batch is not None:
            heads = heads.filter(col("batch") == batch)
        salt_counts = heads.groupBy("address").agg(
            ceil(count("*") / records_per_lane).alias("n_lanes")
        )
        skewed_keys = broadcast_if_few(
            materialize_large(salt_counts.filter("n_lanes > 1"))
        )
        n_salts = coalesce("n_lanes", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                join_groups(df, skewed_keys, ["address"], "left")
                .withColumn("lane", salt)
                .drop("n_lanes")
            )

        heads = add_salt(
            heads, pmod(xxhash64("head", "batch", "file", "number"), n_salts)
        )
        payloads = add_salt(
            snapshot.read(PAYLOADS), explode(sequence(lit(0), n_salts - 1))
        )
        is_intact = (_compute_content_address() == col("address")) & (
            xxhash64("payload") == col("checksum")
        )
        error_message = concat(
            lit("the archive has lost or altered the payload "), F.hex("address")
        )
        verified_payload = (
            when(is_intact, col("payload"))
            .otherwise(raise_error(error_message))
            .alias("payload")
        )
        return heads.join(payloads, ["address", "lane"], "left").select(
            "batch", "file", "number", "head", verified_payload
        )

    def damage(self) -> DataFrame:
        """Return addresses that fail the integrity check, with `problem` (`missing` or `altered`) and `n_records`."""
        snapshot = self._tables.snapshot()
        ref_counts = (
            snapshot.read(HEADS).groupBy("address").agg(count("*").alias("n_records"))
        )
        payload_checks = snapshot.read(PAYLOADS).select(
            "address", (_compute_content_address() == col("address")).alias("is_intact")
        )
        problem = (
            when(col("is_intact").isNull(), "missing")
            .when(~col("is_intact"), "altered")
            .alias("problem")
        )
        return (
            ref_counts.join(payload_checks, "address", "left")
            .select("address", problem, "n_records")
            .dropna(subset="problem")
        )


def _compute_content_address() -> Column:
    return unhex(sha2("payload", 256))
