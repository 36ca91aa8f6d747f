"""Unsupervised topic clustering with spherical k-means over hashed term frequencies.

Each text is assigned to the centroid with the highest cosine similarity to its term frequencies. A centroid holds the
square roots of its cluster's relative term frequencies, which keeps common terms from dominating and gives it unit
norm. A bounded sample is used only for initialization; the final centroids are computed over all documents. All
distributed work uses DataFrame expressions.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    explode,
    explode_outer,
    flatten,
    from_json,
    lit,
    log,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from deedhouse.llm.frames import materialize_large

TERM_BUCKETS = 2048
# Shorter words are mostly stop words, which say little about the topic.
_TERM_PATTERN = r"\p{L}{4,}+"
# Weights are fixed-point integers, so topic assignment does not depend on summation order.
_WEIGHT_SCALE = 10_000
# Each addition costs an interpreted call, so the weights of three topics are packed into one 64-bit integer.
_FIELD_BITS = 21
_FIELD_SHIFTS = range(0, 63, _FIELD_BITS)
_CHUNK_SIZE = (1 << _FIELD_BITS) // _WEIGHT_SCALE


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids, each a vector of `TERM_BUCKETS` weights."""

    centroids: tuple[list[int], ...] = ()

    def of(self, text: Column | str) -> Column:
        """Return the index of the nearest centroid (the lowest on ties), or null if there are no terms or centroids."""
        return self.nearest(hash_terms(text))

    def nearest(self, buckets: Column) -> Column:
        return self._from_scores(
            buckets,
            lambda scores: array_position(scores, array_max(scores)).cast("int") - 1,
        )

    def top_score(self, buckets: Column) -> Column:
        return self._from_scores(buckets, array_max)

    def _from_scores(
        self, buckets: Column, finalize: Callable[[Column], Column]
    ) -> Column:
        """Apply `finalize` to the per-topic weight sums. Terms are summed in chunks to avoid overflowing a bit field."""
        if not self.centroids:
            return lit(None).cast("int")
        packed = [
            [
                sum(weight << shift for weight, shift in zip(weights, _FIELD_SHIFTS))
                for weights in zip(*group)
            ]
            for group in batched(self.centroids, len(_FIELD_SHIFTS))
        ]
        lookups = from_json(lit(json.dumps(packed)), "array<array<bigint>>")
        zero = lit(0).cast("bigint")

        def unpack_fields(total: Column) -> Column:
            return array(
                *[
                    shiftright(total, shift) % (1 << _FIELD_BITS)
                    for shift in _FIELD_SHIFTS
                ]
            )

        def add_chunk_scores(scores: Column, chunk: Column) -> Column:
            totals = transform(
                lookups,
                lambda lookup: aggregate(
                    chunk, zero, lambda acc, bucket: acc + lookup[bucket]
                ),
            )
            return zip_with(
                scores,
                flatten(transform(totals, unpack_fields)),
                lambda acc, x: acc + x,
            )

        def score_terms(terms: Column) -> Column:
            starts = sequence(lit(1), size(terms), lit(_CHUNK_SIZE))
            chunks = transform(starts, lambda start: F.slice(terms, start, _CHUNK_SIZE))
            initial_scores = array_repeat(zero, len(self.centroids))
            return when(
                size(terms) > 0,
                aggregate(chunks, initial_scores, add_chunk_scores, finalize),
            )

        return transform(array(buckets), score_terms)[0]


def hash_terms(text: Column | str) -> Column:
    """Return the hash bucket of each word of four or more letters. Hashing is case-sensitive."""
    terms = regexp_extract_all(text, lit(_TERM_PATTERN), 0)
    return transform(terms, lambda term: pmod(F.hash(term), lit(TERM_BUCKETS)))


def fit_topics(
    docs: DataFrame, n_topics: int = 8, sample_rows: int = 1000, sample_passes: int = 3
) -> TopicModel:
    """Cluster the `text` column into at most `n_topics` topics, numbered by descending term count.

    Centroids are initialized by farthest-first traversal of a length-weighted sample of `sample_rows` texts, then
    refined with `sample_passes` k-means iterations on that sample. One more pass over all documents produces the final
    centroids. The result is independent of partitioning. Null texts and texts without terms are skipped, duplicate rows
    each count, and other columns are ignored. Each text must fit in task memory. Input without terms, including an
    empty DataFrame, yields no topics.
    """
    text_hash = xxhash64("text")
    sample_key = (
        -log((shiftrightunsigned(text_hash, 11) + 1) / 2.0**53) / octet_length("text")
    ).alias("lot")
    texts_df = docs.filter(col("text") != "").select("text", sample_key)
    (max_key,) = (
        texts_df.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(sample_rows)
        .agg(F.max("lot"))
        .first()
    )
    selected_df = texts_df.filter(col("lot") <= max_key).dropDuplicates(["lot"])
    sample_df = materialize_large(
        selected_df.select("lot", hash_terms("text").alias("slots"))
    )

    counts_df = (
        sample_df.select("lot", explode("slots").alias("slot"))
        .groupBy("lot", "slot")
        .count()
    )
    norms_df = counts_df.groupBy("lot").agg(
        sqrt(F.sum(col("count") * col("count"))).alias("length")
    )
    sample_df = materialize_large(sample_df.join(norms_df, "lot"))
    model = TopicModel()
    for _ in range(n_topics):
        scored_df = sample_df.withColumn(
            "cosine", model.top_score(col("slots")) / col("length")
        )
        model = TopicModel(
            model.centroids
            + _compute_centroids(scored_df.orderBy("cosine", "lot").limit(1), lit(0))
        )
    for df in [sample_df] * sample_passes + [
        docs.select(hash_terms("text").alias("slots"))
    ]:
        model = TopicModel(_compute_centroids(df, model.nearest(col("slots"))))
    return model


def _compute_centroids(df: DataFrame, topic: Column) -> tuple[list[int], ...]:
    """Compute centroids, collecting only one count per topic and bucket to the driver. Empty topics are dropped."""
    terms_df = df.withColumn("topic", topic).select(
        "topic", explode_outer("slots").alias("slot")
    )
    counts_by_topic = {}
    for topic_id, bucket, count in terms_df.groupBy("topic", "slot").count().collect():
        if topic_id is not None and bucket is not None:
            counts_by_topic.setdefault(topic_id, [0] * TERM_BUCKETS)[bucket] = count
    by_size = sorted(
        ((sum(counts), counts) for counts in counts_by_topic.values()), reverse=True
    )
    return tuple(
        [round(_WEIGHT_SCALE * (count / total) ** 0.5) for count in counts]
        for total, counts in by_size
    )
