"""Pre-filter a large table before the shuffle when the join keys are too many to broadcast.

The keys are inserted into a blocked Bloom filter (Putze, Sanders and Singler, 2007): each sets four bits of one 64-bit
word. The filter's size is capped, so it can be broadcast and applied while the large table is scanned.
Spark's built-in runtime filters need a selective predicate on the key side, which a materialized key list lacks.
"""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from deedhouse.sources.folders import materialize

# Spark auto-broadcasts a materialized list of up to about this many keys, so a Bloom filter would not help.
FEW_KEYS = 500_000
# A filter has at most 2 ** MAX_ADDRESS_BITS words (64 MB).
MAX_ADDRESS_BITS = 23

# The false positive rate is about 1 in 1,000 at two keys per word, and 1 in 6 at sixteen.
_KEYS_PER_WORD = 2
_MOST_KEYS_PER_WORD = 16
_BITS_PER_KEY = 4
# Broadcast words in arrays of 2 ** _ARRAY_BITS, since one row per word would use five times the memory.
_ARRAY_BITS = 10


class KeyFilter:
    """A Bloom filter over `keys`, built lazily on first use. `n_keys` is an upper bound on the number of keys."""

    def __init__(self, keys: DataFrame, n_keys: int):
        self._keys = keys
        self._address_bits = max(
            min((n_keys // _KEYS_PER_WORD).bit_length(), MAX_ADDRESS_BITS), _ARRAY_BITS
        )
        self._is_clogged = n_keys > _MOST_KEYS_PER_WORD << self._address_bits

    def sift(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key on the same-named columns (null-safe), plus some false positives.

        Does not shuffle `rows`. If the keys would saturate even the largest filter, returns `rows` unfiltered.
        """
        if self._is_clogged:
            return rows
        arrays, (address, mask) = self._arrays, self._address_and_mask()
        word = get(arrays.sieve_words, (address % (1 << _ARRAY_BITS)).cast("int"))
        join_on = [
            shiftright(address, _ARRAY_BITS) == arrays.sieve_array,
            bitwise_not(word).bitwiseAND(mask) == 0,
        ]
        return rows.join(broadcast(arrays), join_on, "left_semi")

    @cached_property
    def _arrays(self) -> DataFrame:
        zeros = self._keys.sparkSession.range(1 << self._address_bits).selectExpr(
            "id AS address", "0L AS word"
        )
        masks = zeros.union(self._keys.select(*self._address_and_mask()))
        words = masks.groupBy("address").agg(bit_or("word").alias("word"))
        sorted_words = sort_array(collect_list(struct("address", "word")))[
            "word"
        ].alias("sieve_words")
        return materialize(
            words.groupBy(shiftright("address", _ARRAY_BITS).alias("sieve_array")).agg(
                sorted_words
            )
        )

    def _address_and_mask(self) -> tuple[Column, Column]:
        """Derive the word address from the key hash's high bits and the mask from its low bits.

        Columns are cast to the key types first, because the hash depends on the data type.
        """
        key_hash = xxhash64(
            *[col(field.name).try_cast(field.dataType) for field in self._keys.schema]
        )
        bit_positions = [
            shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BITS_PER_KEY)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return shiftrightunsigned(key_hash, 64 - self._address_bits), mask


def build_key_filter_if_large(keys: DataFrame, n_keys: int) -> KeyFilter | None:
    return KeyFilter(keys, n_keys) if n_keys > FEW_KEYS else None


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to the materialized `keys`. Few non-matching rows are shuffled, so wide rows are fine."""
    key_filter = build_key_filter_if_large(keys, keys.count())
    return (key_filter.sift(rows) if key_filter else rows).join(
        keys, keys.columns, "left_semi"
    )
