"""Tests for WARC I/O and archiving. All pages and records are synthetic, and some files are intentionally corrupt."""

import gzip
import random
import re
import zlib
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1, sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedhouse.llm import warc
from deedhouse.llm.archive import Archive
from deedhouse.llm.warc import (
    describe_records,
    build_page_records,
    read_warc,
    write_warc,
)
from tests.building import row_multiset
from tests.llm.corpus import with_conflicting_columns

DAY = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def pages(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(pages_df).selectExpr(
        "*", "1 AS content", "2 AS name", "3 AS head"
    )


def records(spark, rows):
    return spark.createDataFrame(rows, "head binary, payload binary").selectExpr(
        "*", "1 AS address", "'x' AS number"
    )


def make_external_warc_record(payload: bytes, http_header: bytes = b"") -> bytes:
    content_type = (
        b"application/http;msgtype=response"
        if http_header
        else b"application/octet-stream"
    )
    header = b"WARC/1.0\r\nwarc-type:resource\r\nX:  \xff\r\n\tfolded\r\ncontent-type: %s\r\nCONTENT-LENGTH:  %d\r\n"
    return (
        header % (content_type, len(http_header + payload))
        + b"\r\n"
        + http_header
        + payload
        + b"\r\n\r\n"
    )


def read_gzip_members(directory) -> list[bytes]:
    members = []
    for file in directory.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return members


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def test_serializes_response_and_revisit_records(spark, tmp_path):
    rows = [
        (2, "http://b.invalid/", "é"),
        (1, "http://a.invalid/x y\r\nWARC-Type: fake", "é"),
    ]
    write_warc(build_page_records(pages(spark, rows), DAY), str(tmp_path / "out"))
    response, revisit = sorted(
        member.decode() for member in read_gzip_members(tmp_path / "out")
    )
    response_id, revisit_id = (
        re.search(r"<urn:uuid:[-0-9a-f]{36}>", record)[0]
        for record in (response, revisit)
    )
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
    assert response == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {response_id}\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        "WARC-Target-URI: http://a.invalid/x%20y%0D%0AWARC-Type:%20fake\r\n"
        f"WARC-Payload-Digest: sha1:{digest('é'.encode())}\r\nPage-ID: 1\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http_header) + 2}\r\n\r\n{http_header}é\r\n\r\n"
    )
    assert (
        response_id != revisit_id
        and f"WARC-Profile: {warc.REVISIT_PROFILE}\r\nWARC-Refers-To: {response_id}\r\n"
        in revisit
    )
    assert revisit.endswith(
        f"Content-Length: {len(http_header)}\r\n\r\n{http_header}\r\n\r\n"
    )


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_edge_case_pages_round_trip_through_archive_and_warc(
    spark, archive, tmp_path, min_bytes
):
    texts = [
        None,
        "",
        "ab",
        "ab",
        "漢字",
        "漢字",
        "漢字",
        "long " * 300_000,
        make_external_warc_record(b"x").decode("latin-1"),
    ]
    rows = [(9 - n, None, text) for n, text in enumerate(texts)] + [
        (None, "", "漢字"),
        (5, None, "漢字"),
    ]
    archive.add(build_page_records(pages(spark, rows), DAY, min_bytes), "crawl")
    write_warc(archive.records(), str(tmp_path / "out"), records_per_file=2)

    expected = Counter()
    for page_id, _, text in rows:
        payload = (text or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_text in rows
            if other_id and (other_text or "") == (text or "")
        )
        type_and_ref = (
            ("revisit", first_id)
            if page_id != first_id and len(payload) >= min_bytes
            else ("response", None)
        )
        expected[page_id, len(payload), digest(payload), *type_and_ref] += 1
    assert (
        row_multiset(
            describe_records(read_warc(spark, str(tmp_path / "out"))).drop(
                "record_id", "url"
            )
        )
        == expected
    )


def test_external_warc_files_are_reconstructed_byte_for_byte(
    spark, archive, tmp_path, monkeypatch
):
    rng = random.Random(0)
    fragments = [b"\r", b"\n", b"\r\n", b"\r\n\r\n", b"\xff\x00", b"WARC/1.0\r\n"]
    payloads = [
        b"".join(rng.choices(fragments, k=n)) for n in [0, 1, 2, 3, 50_000, 70_000]
    ]
    http_headers = [b"", b"HTTP/1.1 404 Nope\r\nX: \xe9\r\n\r\n"]
    records_by_file = {
        name: [
            make_external_warc_record(rng.choice(payloads), rng.choice(http_headers))
            for _ in range(30)
        ]
        for name in ("plain.warc", "whole.warc.gz", "members.warc.gz")
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records_by_file["plain.warc"]))
    (tmp_path / "in/whole.warc.gz").write_bytes(
        gzip.compress(b"".join(records_by_file["whole.warc.gz"]))
    )
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records_by_file["members.warc.gz"]))
    )

    archive.add(read_warc(spark, str(tmp_path / "in")), "import")
    reconstructed = {}
    for row in archive.records().orderBy("number").collect():
        reconstructed.setdefault(row.file.rpartition("/")[2], []).append(
            row["head"] + row.payload + warc.RECORD_END
        )
    assert reconstructed == records_by_file
    assert row_multiset(archive.payloads()) == {
        (sha256(payload).digest(), payload): 1 for payload in payloads
    }

    monkeypatch.setattr(warc, "_MEMBER_BYTES", 60_000)
    write_warc(archive.records(), str(tmp_path / "out"))
    assert row_multiset(
        read_warc(spark, str(tmp_path / "out")), "head", "payload"
    ) == row_multiset(archive.records(), "head", "payload")


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (make_external_warc_record(b"x" * 50)[:-30], "middle of a record"),
        (make_external_warc_record(b"abc").replace(b"abc", b"abcdef"), "not as long"),
        (b"<html>\r\n\r\n", "no WARC record"),
    ],
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content, message):
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(Exception, match=f"broken.warc.gz .*{message}"):
        read_warc(spark, str(tmp_path)).collect()


def test_writes_null_payloads_as_empty_and_skips_rows_without_headers(spark, tmp_path):
    header = make_external_warc_record(b"").removesuffix(warc.RECORD_END)
    records_df = records(
        spark, [(header, None), (header, None), (None, None), (None, b"x"), (b"", b"x")]
    )
    write_warc(records_df, str(tmp_path / "out"))
    assert row_multiset(read_warc(spark, str(tmp_path / "out")), "head", "payload") == {
        (header, b""): 2
    }
    metadata = row_multiset(
        describe_records(records_df), "record_type", "payload_bytes", "payload_digest"
    )
    assert metadata == {
        ("resource", 0, digest(b"")): 2,
        (None, 0, digest(b"")): 1,
        (None, 1, digest(b"x")): 2,
    }


def test_add_deduplicates_payloads_across_batches_and_is_idempotent(spark, archive):
    first_batch = [(b"1", b"old"), (b"1", b"old"), (None, None)]
    second_batch = [(b"2", b"old"), (b"3", b"new")]
    for name, rows in [
        ("first", first_batch),
        ("second", second_batch),
        ("first", first_batch),
    ]:
        archive.add(records(spark, rows), name)
    assert row_multiset(archive.payloads(), "payload") == {
        (b"old",): 1,
        (b"",): 1,
        (b"new",): 1,
    }
    assert row_multiset(archive.records("first"), "head", "payload") == {
        (b"1", b"old"): 2,
        (b"", b""): 1,
    }
    assert archive.records().count() == 5 and archive.damage().isEmpty()


def test_skewed_payload_join_is_spread_across_partitions(spark, archive, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    archive.add(records(spark, [(b"%d" % n, b"shared") for n in range(600)]), "crawl")
    partition_counts = row_multiset(
        archive.records(records_per_lane=10).selectExpr(
            "spark_partition_id()", "payload"
        )
    )
    assert partition_counts.total() == 600 and max(partition_counts.values()) < 200


def test_detects_missing_and_corrupt_payloads(spark, archive, tmp_path):
    archive.add(
        records(
            spark, [(b"1", b"lost"), (b"2", b"true"), (b"3", b"true"), (b"4", b"fine")]
        ),
        "crawl",
    )
    for file in tmp_path.glob("archive/payloads/*/*/*.parquet"):
        table = pq.read_table(file, partitioning=None)
        rows = [
            row | {"payload": row["payload"].replace(b"true", b"fake")}
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(
                [row for row in rows if row["payload"] != b"lost"], table.schema
            ),
            file,
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert row_multiset(archive.damage(), "problem", "n_records") == {
        ("missing", 1): 1,
        ("altered", 2): 1,
    }
    with pytest.raises(Exception, match="lost or altered"):
        archive.records().collect()


def test_handles_empty_input(spark, archive, tmp_path):
    archive.add(build_page_records(pages(spark, []), DAY), "nothing")
    write_warc(archive.records(), str(tmp_path / "out"))
    assert describe_records(read_warc(spark, str(tmp_path / "out"))).isEmpty()
