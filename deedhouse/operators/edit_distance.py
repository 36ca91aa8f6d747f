"""Exact similarity self-join for strings within edit distance 2, without a cross join.

Two edits leave at least one of a string's three segments unchanged, so strings can be bucketed by segment (Li, Deng,
Wang and Feng, "Pass-Join", 2011). A common segment, such as `PARTNERS LP`, produces a skewed bucket. Its strings share
that segment, so the same argument applies to their remainders, and buckets are split recursively until small enough.

Each split multiplies a bucket's rows, and larger inputs have more buckets to split. Spark therefore splits only the
buckets that are too large for a task, and shuffles them once. All finer splits happen within the tasks.

Each bucket row holds a `text` and its unmatched remainder, `rest`. A string is an `anchor` for its own length, and it
also probes the anchors that are shorter by a `surplus` of one or two characters. `length` is the length of the
anchors' remainders.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from deedhouse.operators.edit_buckets import HASH_BITS, MAX_EDITS, candidate_pairs
from deedhouse.operators.grouping import join_groups
from deedhouse.sources.folders import materialize

# Maximum anchors a string is compared with per bucket. Larger buckets are split, not truncated.
ANCHORS_PER_BUCKET = 64
# Maximum rows per bucket that a task holds in memory. Larger buckets are split before the shuffle.
ROWS_PER_BUCKET = 200_000

# Each string expands to 11 rows, so a task sorts about 100 MB.
_TEXTS_PER_TASK = 100_000
# A split expands each row at most 4x, so the average counter reaches 1/16 of its limit.
_COUNTER_CAPACITY_PER_ROW = 64


def find_near_pairs(
    df: DataFrame,
    column: str,
    within: Sequence[str] = (),
    anchors_per_bucket: int = ANCHORS_PER_BUCKET,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Return the pairs of values in `column` with Levenshtein `distance` 1 or 2, as `text_a` < `text_b`.

    If `within` is given, values are paired only within groups defined by those columns.
    """
    scope = struct(*within) if within else lit(0)
    texts = (
        df.select(scope.alias("scope"), col(column).alias("text"))
        .filter(col("text") != "")
        .distinct()
    )
    texts = texts.withColumn("bucket", xxhash64("scope"))
    if not within:
        return _verify_pairs(
            _generate_candidates(
                materialize(texts), anchors_per_bucket, rows_per_bucket
            )
        )

    bucket_sizes = (
        texts.groupBy("bucket").agg(count("*").alias("n_texts")).filter("n_texts > 1")
    )
    sized_df = materialize(join_groups(texts, bucket_sizes, ["bucket"]))
    is_large = col("n_texts") > anchors_per_bucket
    small_buckets = sized_df.filter(~is_large)
    large_buckets = sized_df.filter(is_large)
    other_texts = small_buckets.select("bucket", "scope", col("text").alias("other"))
    candidates = (
        small_buckets.join(other_texts, ["bucket", "scope"])
        .filter("text < other")
        .select("text", "other")
    )
    if not large_buckets.isEmpty():
        candidates = candidates.union(
            _generate_candidates(large_buckets, anchors_per_bucket, rows_per_bucket)
        )
    return _verify_pairs(candidates)


def _generate_candidates(
    texts: DataFrame, anchors_per_bucket: int, rows_per_bucket: int
) -> DataFrame:
    """Return (`text`, `other`) candidates per scope: every match in at least one order, plus some false positives."""
    n_texts = texts.count()
    n_partitions = max(
        n_texts // _TEXTS_PER_TASK, texts.sparkSession.sparkContext.defaultParallelism
    )
    bucketed_df = _split_oversized_buckets(
        _split_by_length(texts), n_texts * (MAX_EDITS + 1), rows_per_bucket
    )
    # Buckets with colliding IDs are searched together, so no pairs are lost.
    bucket_id = shiftleft(col("length").cast("bigint"), HASH_BITS) + shiftrightunsigned(
        "bucket", 64 - HASH_BITS
    )
    keyed_df = bucketed_df.select(
        bucket_id.alias("bucket"), "scope", "text", "rest", "anchor"
    )
    pairs = (
        keyed_df.repartition(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(candidate_pairs, anchors_per_bucket=anchors_per_bucket),
            texts.selectExpr(
                "scope", "text", "scope AS other_scope", "text AS other"
            ).schema,
        )
    )
    return pairs.filter("scope = other_scope").select("text", "other")


def _split_oversized_buckets(
    df: DataFrame, n_rows: int, rows_per_bucket: int
) -> DataFrame:
    """Split all buckets once, then repeatedly while oversized. Buckets share counters to keep the aggregation small."""
    completed_dfs = []
    while True:
        df = _split_by_segment(df)
        n_counters = 1 + n_rows * _COUNTER_CAPACITY_PER_ROW // rows_per_bucket
        # Anchors with at most two remaining characters all match each other, so splitting them does not help.
        counter = when(col("length") > MAX_EDITS, pmod("bucket", lit(n_counters)))
        counts = df.groupBy(counter.alias("counter")).count().dropna()
        oversized_df = materialize(
            counts.filter(col("count") > rows_per_bucket).select("counter")
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, df)
        completed_dfs.append(
            df.join(broadcast(oversized_df), counter == col("counter"), "left_anti")
        )
        df = materialize(
            df.join(broadcast(oversized_df), counter == col("counter"), "left_semi")
        )
        n_rows = df.count()


def _split_by_length(texts: DataFrame) -> DataFrame:
    length_diffs = sequence(lit(0), least(F.length("rest") - 1, lit(MAX_EDITS)))
    df = texts.withColumn("rest", make_valid_utf8("text")).withColumn(
        "surplus", explode(length_diffs)
    )
    return df.withColumn("length", F.length("rest") - col("surplus")).withColumns(
        {"bucket": xxhash64("bucket", "length"), "anchor": col("surplus") == 0}
    )


def _split_by_segment(df: DataFrame) -> DataFrame:
    """Explode each row into one sub-bucket per possible position of an anchor's unchanged segment in `rest`.

    The segment is the prefix, the suffix or, with one edit on each side, the middle shifted by at most one character.
    A left shift requires strings of equal length, and is covered by a right shift with the other string as the anchor.
    """
    surplus = col("surplus")
    length = col("length")
    middle_start, middle_end = ((length * i / 3).cast("int") for i in (1, 2))

    def build_span(segment: int, start: Column, end: Column, shift: Column) -> Column:
        fields = {
            "segment": lit(segment),
            "start": start + shift,
            "end": end + shift,
            "shift": shift,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    spans = array(
        build_span(0, lit(0), middle_start, lit(0)),
        *[build_span(1, middle_start, middle_end, lit(shift)) for shift in (0, 1)],
        build_span(2, middle_end, length, surplus),
    )
    is_feasible = (col("segment") != 1) | (surplus - col("shift") <= 1)
    segment_length = col("end") - col("start")
    return (
        df.select("*", inline(spans))
        .filter(is_feasible)
        .select(
            xxhash64(
                "bucket", "segment", substr("rest", col("start") + 1, segment_length)
            ).alias("bucket"),
            "scope",
            "text",
            concat(left("rest", "start"), substr("rest", col("end") + 1)).alias("rest"),
            surplus,
            (length - segment_length).alias("length"),
            (col("anchor") & (col("shift") == 0)).alias("anchor"),
        )
    )


def _verify_pairs(candidates: DataFrame) -> DataFrame:
    distances = candidates.select(
        least("text", "other").alias("text_a"),
        greatest("text", "other").alias("text_b"),
        levenshtein("text", "other", MAX_EDITS).alias("distance"),
    )
    return distances.filter("distance > 0").distinct()
