"""Represent WARC records (ISO 28500) as DataFrame rows, and read and write `.warc.gz` files.

A record has two binary columns, `head` and `payload`. The head contains every byte before the payload: the WARC header
and, if the block is an HTTP message, the HTTP header. Concatenating head, payload and `RECORD_END` reproduces the record
byte for byte. File I/O goes through Spark, so any Spark-supported file system works and failed tasks leave no files
behind.
"""

import gzip
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    make_valid_utf8,
    min_by,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from deedhouse.llm.frames import (
    broadcast_if_few,
    large_write_settings,
    materialize_large,
)
from deedhouse.operators.grouping import join_groups
from deedhouse.sources.folders import Folder

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC extension field that stores the page ID.
PAGE_FIELD = "Page-ID"

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS_TO_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_HTTP_BLOCK = re.compile(rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE)
# A gzip member ends with its uncompressed size as four little-endian bytes, so up to this size its last byte is zero.
_MEMBER_BYTES = (1 << 24) - 1
_BATCH_BYTES = 2 << 20


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one WARC record per row from `page_id`, `url` and `html`, with the UTF-8 encoded HTML as the payload.

    Among pages with identical payloads of at least `min_revisit_bytes`, the smallest ID gets the `response` record. Null
    IDs sort last and record IDs break ties. The others get a `revisit` record that references it and has no payload.

    Null HTML is treated as empty, a null URL becomes `about:blank`, and line breaks in URLs are percent-encoded.
    Duplicate rows produce identical records. Other columns are ignored. Each page must fit in task memory. Empty input
    returns no records.
    """
    df = pages.select(
        "page_id",
        _target_uri(col("url")).alias("target"),
        coalesce("html", lit("")).alias("html"),
    )
    df = df.withColumns(
        {
            "content": sha2("html", 256),
            "sha1": F.sha1("html"),
            "n_bytes": octet_length("html"),
        }
    )
    df = df.withColumn("name", F.md5(to_json(struct("page_id", "target", "content"))))

    original = min_by("name", struct(col("page_id").isNull(), "page_id", "name")).alias(
        "original"
    )
    counts_df = (
        df.filter(col("n_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(original, count("*").alias("n_uses"))
    )
    duplicates_df = broadcast_if_few(
        materialize_large(counts_df.filter("n_uses > 1").drop("n_uses")),
        max_rows=200_000,
    )
    is_revisit = coalesce(col("name") != col("original"), lit(False))

    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": "n_bytes"},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("name"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": "target",
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32("sha1")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        PAGE_FIELD: "page_id",
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("n_bytes")),
    }
    return join_groups(df, duplicates_df, ["content"], "left").select(
        concat(_build_header("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("head"),
        when(is_revisit, "").otherwise(col("html")).cast("binary").alias("payload"),
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return one row of metadata per record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `record_id` and `url`.
    The size and base32 SHA-1 digest are computed from the payload bytes. A revisit inherits both from the record it
    references, whose page ID is `refers_to`; all three are null if that record is missing from the input.

    A null payload is treated as empty, and a null head has no fields. Duplicate records each get a row. Other columns
    are ignored.
    """
    records = records.withColumn("payload", coalesce("payload", lit(b"")))
    header = substring_index(
        make_valid_utf8(col("head").cast("string")), RECORD_END.decode(), 1
    ).alias("header")
    stats_df = records.select(
        header,
        octet_length("payload").alias("n_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    metadata_df = materialize_large(
        stats_df.select(
            _extract_header_field(PAGE_FIELD).try_cast("bigint").alias("page_id"),
            struct(
                col("n_bytes").cast("bigint").alias("bytes"),
                _base32("sha1").alias("digest"),
            ).alias("payload"),
            _extract_header_field("WARC-Type").alias("record_type"),
            _extract_header_field("WARC-Record-ID").alias("record_id"),
            _extract_header_field("WARC-Target-URI").alias("url"),
            _extract_header_field("WARC-Refers-To").alias("original_id"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals_df = (
        metadata_df.filter(~is_revisit)
        .dropna(subset="record_id")
        .groupBy(col("record_id").alias("original_id"))
    )
    originals_df = originals_df.agg(
        F.min("page_id").alias("refers_to"), F.min("payload").alias("payload")
    )
    revisits_df = join_groups(
        metadata_df.filter(is_revisit).drop("payload"),
        originals_df,
        ["original_id"],
        "left",
    )
    return (
        metadata_df.filter(~is_revisit)
        .unionByName(revisits_df, allowMissingColumns=True)
        .select(
            "page_id",
            col("payload.bytes").alias("payload_bytes"),
            col("payload.digest").alias("payload_digest"),
            "record_type",
            "refers_to",
            "record_id",
            "url",
        )
    )


def write_warc(
    records: DataFrame, folder: str, records_per_file: int = 50_000, level: int = 6
) -> None:
    """Write records to `.warc.gz` files in a new directory. Each starts a gzip member, so it can be indexed by offset.

    A null payload is treated as empty. Rows with a null or empty head are skipped, as they would make the file
    unreadable. Duplicate records are kept and other columns are ignored. Each record must fit in task memory. Empty
    input produces a directory with no WARC files.
    """

    def compress_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_record(record, level)[:-1] for record in batch.to_pylist()],
            pa.binary(),
        )

    records = records.filter(octet_length("head") > 0).withColumn(
        "payload", coalesce("payload", lit(b""))
    )
    members = arrow_udf(compress_batch, "binary")(
        concat("head", "payload", lit(RECORD_END))
    )
    # The text writer appends a line separator to every row, which restores the trailing zero byte stripped above.
    writer = records.select(members.cast("string")).write.options(
        maxRecordsPerFile=records_per_file
    )
    with large_write_settings(records.sparkSession):
        writer.text(folder, compression="none", lineSep="\0")
    Folder(records.sparkSession, folder).change_suffixes(".txt", ".warc.gz")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `.warc.gz` and `.warc` files, returning each record with its `file` and its `number` within it.

    Compressed files of any size are streamed; an uncompressed file must fit in task memory. A truncated or invalid
    WARC file fails the job with an error that names the file.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    file = col("_metadata.file_path")
    gzip_df = reader.text(
        folder, lineSep=RECORD_END.decode(), pathGlobFilter="*.warc.gz"
    )
    plain_df = reader.load(folder, "binaryFile", pathGlobFilter="*.warc").select(
        file, "content"
    )
    chunks_df = plain_df.union(
        gzip_df.select(file, concat(col("value").cast("binary"), lit(RECORD_END)))
    )
    return chunks_df.mapInArrow(
        _parse_chunk_batches, "file string, number bigint, head binary, payload binary"
    )


def _target_uri(url: Column) -> Column:
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header, including its terminating blank line. Null fields are omitted."""
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _extract_header_field(name: str) -> Column:
    return nullif(
        regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*+([^\r\n]*+)", 1), lit("")
    )


def _record_id(md5: str) -> Column:
    """Format an MD5 digest as a name-based UUID, so that a retried task writes the same record."""
    return regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: str) -> Column:
    groups = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*groups), _DIGITS_TO_32, _BASE32)


def _compress_record(record: bytes, level: int) -> bytes:
    starts = range(0, len(record), _MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[start : start + _MEMBER_BYTES], level, mtime=0)
        for start in starts
    )


def _parse_chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    rows, n_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for index, (head, payload) in enumerate(
            _split_records(map(itemgetter(1), file_chunks), file)
        ):
            rows.append(
                {"file": file, "number": index, "head": head, "payload": payload}
            )
            n_bytes += len(head) + len(payload)
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_records(chunks: Iterable[bytes], file: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (head, payload) pairs, splitting by Content-Length so a payload can contain anything, even a WARC file."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while (header_end := buffer.find(RECORD_END)) >= 0:
            if buffer.startswith(b"\r\n"):
                del buffer[:2]
                continue
            block_start = header_end + len(RECORD_END)
            length_match = buffer.startswith(b"WARC/") and _CONTENT_LENGTH.search(
                buffer, 0, block_start
            )
            if not length_match:
                raise ValueError(
                    f"{file} holds something that is no WARC record: {bytes(buffer[:40])!r}"
                )
            block_end = block_start + int(length_match[1])
            if len(buffer) < block_end + len(RECORD_END):
                break
            if not buffer.startswith(RECORD_END, block_end):
                raise ValueError(
                    f"{file} holds a record that is not as long as it declares"
                )
            is_http = _HTTP_BLOCK.search(buffer, 0, block_start)
            http_end = (
                buffer.find(RECORD_END, block_start, block_end) if is_http else -1
            )
            payload_start = max(block_start, http_end + len(RECORD_END))
            yield bytes(buffer[:payload_start]), bytes(buffer[payload_start:block_end])
            del buffer[: block_end + len(RECORD_END)]
    if buffer.strip():
        raise ValueError(f"{file} ends in the middle of a record")
