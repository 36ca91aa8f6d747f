"""Store a corpus as blocks of whole documents and compute corpus-wide counts for each block's keys.

N-gram scoring, ranking shingles by frequency and finding repeated strings all need about one global count per word.
Joining one row per word to a count table would shuffle dozens of bytes per word and send every occurrence of a hot key
to one task. Instead, each block sends its distinct keys once, packed in sorted arrays, and receives the counts in the
same order. With many blocks, the arrays pass through relays that partially aggregate by key. Each task therefore holds
about one block's worth of keys, regardless of corpus size or key skew.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, DataType, StructType

from deedhouse.llm.arrays import (
    release_unused_memory,
    unique_with_inverse,
    flatten_to_bytes,
    slices,
)
from deedhouse.llm.frames import materialize_large

BLOCK_BYTES = 6 << 20
# Limits both the fan-in (senders read) and the fan-out (key ranges written) of a task.
MAX_FAN_OUT = 512
# Keys with this bit set are also aggregated into a combined total. Fingerprints never set it.
MARKER_BIT = np.uint64(1)

_UPPER_32_BITS_MASK = np.uint64(0xFFFFFFFF << 32)
_REQUEST_SCHEMA = "lane bigint, sender bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "lane bigint, sender bigint, totals binary, n_marked bigint, marked_total bigint"
)


class BlockCounts(Protocol):
    """An operator's per-block counts: 64-bit `keys`, possibly repeated, and the weight each adds to its count."""

    keys: np.ndarray
    weights: np.ndarray


class GlobalCounts(NamedTuple):
    """Corpus-wide counts per key, plus the number of distinct keys with `MARKER_BIT` set and their total count."""

    of_keys: np.ndarray
    n_marked: int
    marked_total: int


class TextBlocks:
    """A table's `text` column, materialized to shared storage as compressed blocks. Null text is treated as empty.

    Each text is stored with its `carried` value, such as its id. Block numbers are fixed at write time, so they are
    stable across task retries. `n_bytes` is the total text size and `max_words` is an upper bound on the word count.
    """

    def __init__(
        self,
        docs: DataFrame,
        carried: Column,
        block_bytes: int = BLOCK_BYTES,
        max_fan: int = MAX_FAN_OUT,
    ):
        texts_df = docs.select(
            carried.alias("carried"), col("text").cast("binary").alias("text")
        )
        self.carried_type: DataType = texts_df.schema.toNullable()["carried"].dataType
        schema = StructType.fromDDL(
            "block bigint, n_bytes bigint, max_words bigint, offsets binary, data binary"
        )
        schema.add("carried", ArrayType(self.carried_type))
        self.rows = materialize_large(
            texts_df.mapInArrow(
                lambda batches: _pack_blocks(batches, block_bytes), schema
            )
        )
        sizes = self.rows.agg(count("*"), F.sum("n_bytes"), F.sum("max_words")).first()
        self.n_blocks, self.n_bytes, self.max_words = (size or 0 for size in sizes)
        self._max_fan = max_fan

    def map(
        self, func: Callable[["Block"], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(batch.num_rows):
                    yield from release_unused_memory(
                        func(Block(batch, row_idx))
                    ).to_batches()

        return self.rows.mapInArrow(map_batches, schema)

    def join(
        self,
        other_df: DataFrame,
        func: Callable[["Block", pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with `other_df` on the `block` column and apply `func` to each block and its matching rows."""
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: release_unused_memory(func(Block(left, 0), right)),
            schema,
        )

    def with_counts[T: BlockCounts](
        self,
        count_keys: Callable[["Block"], T],
        func: Callable[["Block", T, GlobalCounts], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` to each block, its `count_keys` result and the `GlobalCounts` for those keys."""
        n_hops = max(1, math.ceil(math.log(max(self.n_blocks, 1), self._max_fan)))
        fan_out = max(1, math.ceil(self.n_blocks ** (1 / n_hops)))

        def request_counts(block: Block) -> pa.Table:
            block_counts = count_keys(block)
            keys, counts, _ = _sum_by_key(block_counts.keys, block_counts.weights)
            return _build_requests(block.number, keys, counts, range(fan_out), fan_out)

        def apply_counts(block: Block, responses: pa.Table) -> pa.Table:
            block_counts = count_keys(block)
            counts = _decode_responses(responses)
            counts = counts._replace(
                of_keys=counts.of_keys[unique_with_inverse(block_counts.keys)[1]]
            )
            return func(block, block_counts, counts)

        responses_df = materialize_large(
            _resolve_count_requests(
                self.map(request_counts, _REQUEST_SCHEMA), fan_out, fan_out, n_hops - 1
            )
        )
        return self.join(
            responses_df.withColumnRenamed("sender", "block"), apply_counts, schema
        )


class Block:
    """A decompressed block in a task: its `number`, `texts`, raw `data` with `offsets`, and `carried` values."""

    def __init__(self, batch: pa.Table | pa.RecordBatch, row_idx: int):
        self.number: int = batch["block"][row_idx].as_py()
        self.carried: pa.Array = batch["carried"][row_idx].values
        self.data: bytes = zstandard.decompress(batch["data"][row_idx].as_buffer())
        self.offsets: np.ndarray = _unpack(batch["offsets"][row_idx]).view(np.int64)

    @property
    def texts(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self.carried), pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        )


def truncate_hashes(hashes: np.ndarray, n_keys: int, extra_bits: int) -> np.ndarray:
    """Truncate hashes to their leading bits so that they compress better.

    Among `n_keys` keys, about one in `2 ** extra_bits` then collides with another and shares its count, at any scale.
    """
    dropped_bits = np.uint64(max(1, 64 - n_keys.bit_length() - extra_bits))
    return hashes >> dropped_bits << dropped_bits


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block_id, batch in enumerate(
        slices(batches, block_bytes), start=TaskContext.get().partitionId() << 24
    ):
        data, offsets = flatten_to_bytes(batch["text"])
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_bytes": [len(data)],
                "max_words": [np.count_nonzero(data <= ord(" ")) + batch.num_rows],
                "offsets": [_pack(offsets)],
                "data": [zstandard.compress(data.tobytes())],
                "carried": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["carried"]
                ),
            }
        )


def _resolve_count_requests(
    requests_df: DataFrame, n_lanes: int, fan_out: int, relay_hops: int
) -> DataFrame:
    """Return the global counts for each request's keys. Keys are range-partitioned into `n_lanes` equal lanes."""
    if not relay_hops:
        return requests_df.groupBy("lane").applyInArrow(
            lambda requests: release_unused_memory(_build_responses(requests, None)),
            _RESPONSE_SCHEMA,
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, counts, _, _ = _merge_requests(requests)
        first_lane = requests["lane"][0].as_py() * fan_out
        return _build_requests(
            requests["relay"][0].as_py(),
            keys,
            counts,
            range(first_lane, first_lane + fan_out),
            n_lanes * fan_out,
        )

    relay_groups = requests_df.withColumn(
        "relay", pmod(xxhash64("sender"), lit(fan_out**relay_hops))
    ).groupBy("lane", "relay")
    relay_responses = _resolve_count_requests(
        relay_groups.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        n_lanes * fan_out,
        fan_out,
        relay_hops - 1,
    )
    relay_responses = relay_responses.withColumn(
        "wider_lane", floor(col("lane") / fan_out)
    ).groupBy("wider_lane", "sender")
    return relay_groups.cogroup(relay_responses).applyInArrow(
        lambda requests, responses: _build_responses(
            requests, _decode_responses(responses)
        ),
        _RESPONSE_SCHEMA,
    )


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, target_lanes: range, n_lanes: int
) -> pa.Table:
    """Split the sorted keys into one request row per target lane, including lanes that get no keys."""
    split_indices = np.searchsorted(
        (keys >> np.uint64(32)) * np.uint64(n_lanes) >> np.uint64(32),
        np.uint64(target_lanes[1:]),
    )
    return pa.table(
        {
            "lane": target_lanes,
            "sender": [sender] * len(target_lanes),
            "keys": list(map(_pack_sorted, np.split(keys, split_indices))),
            "counts": list(map(_pack, np.split(counts, split_indices))),
        }
    )


def _build_responses(requests: pa.Table, counts: GlobalCounts | None) -> pa.Table:
    """Map the distinct keys' `counts` back to each request. The last hop sees all senders, so it uses its own sums."""
    keys, sums, inverse, end_offsets = _merge_requests(requests)
    if counts is None:
        marked_sums = sums[keys & MARKER_BIT > 0]
        counts = GlobalCounts(sums, np.count_nonzero(marked_sums), marked_sums.sum())
    return pa.table(
        {
            "lane": requests["lane"],
            "sender": requests["sender"],
            "totals": list(
                map(_pack, np.split(counts.of_keys[inverse], end_offsets[:-1]))
            ),
            "n_marked": np.full(requests.num_rows, counts.n_marked),
            "marked_total": np.full(requests.num_rows, counts.marked_total),
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    keys = [_unpack_sorted(part) for part in requests["keys"]]
    counts = np.concatenate([_unpack(part) for part in requests["counts"]]).view(
        np.int64
    )
    return *_sum_by_key(np.concatenate(keys), counts), np.cumsum(
        [len(part) for part in keys]
    )


def _decode_responses(responses: pa.Table) -> GlobalCounts:
    totals = np.concatenate(
        [_unpack(part) for part in responses.sort_by("lane")["totals"]]
    )
    return GlobalCounts(
        totals.view(np.int64),
        *(responses[name].to_numpy().sum() for name in ("n_marked", "marked_total")),
    )


def _sum_by_key(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their summed weights, and each input key's index into the distinct keys."""
    unique_keys, inverse = unique_with_inverse(keys)
    return (
        unique_keys,
        np.bincount(inverse, weights, len(unique_keys)).astype(np.int64),
        inverse,
    )


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Compress sorted keys, delta-encoding the upper 32 bits because consecutive values are close."""
    return _pack(keys - np.append(np.uint64(0), keys[:-1] & _UPPER_32_BITS_MASK))


def _unpack_sorted(packed: pa.BinaryScalar) -> np.ndarray:
    deltas = _unpack(packed)
    return np.cumsum(deltas & _UPPER_32_BITS_MASK) | deltas & ~_UPPER_32_BITS_MASK


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers by byte plane, entropy-coding each plane separately. Most bytes are zero."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=numbers.nbytes)
    planes = numbers.view(np.uint8).reshape(-1, 8).T
    chunks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(chunks) + stream.flush()


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return planes.T.copy().reshape(-1).view(np.uint64)
