"""Queries that run each corpus operator on its full input table in a data directory, with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    get,
    lit,
    nvl,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from deedhouse.llm.archive import Archive
from deedhouse.llm.chat import format_conversations
from deedhouse.llm.decontamination import find_contamination
from deedhouse.llm.frames import materialize_large
from deedhouse.llm.jaccard import find_near_duplicate_groups
from deedhouse.llm.language_model import score_with_corpus_model
from deedhouse.llm.quality import train_quality
from deedhouse.llm.repeats import remove_repeats
from deedhouse.llm.search import find_top_inner_products
from deedhouse.llm.sharding import shuffle_into_shards
from deedhouse.llm.stages import N_SHARDS, QUALITY_THRESHOLD, mix_corpus
from deedhouse.llm.tables import (
    CLASSIFIER_FOLD,
    LANGUAGE_MODEL_FOLD,
    in_fold,
    read_corpus_table,
    load_training_examples,
)
from deedhouse.llm.toxicity import train_toxicity
from deedhouse.llm.warc import (
    describe_records,
    build_page_records,
    read_warc,
    write_warc,
)
from deedhouse.llm.whitening import sum_dimensions, fit_whitening, is_usable
from deedhouse.sources.folders import scratch_path

TOXICITY_THRESHOLD = 0.5
# Bytes per record in a shard, excluding the text.
RECORD_OVERHEAD = 16
# Scale factor for quantizing vector components to integers, so that scores and ties are exact.
QUANTIZATION = 64
QUERY_STRIDE = 20
N_NEIGHBOURS = 20
WHITENING_QUANTIZATION = 256
N_COMPONENTS = 4
# A WARC record needs a date, which the pages do not have.
CRAWL_DATE = datetime(2025, 1, 1, tzinfo=UTC)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents totalling half the words, calibrated to flattened source, language and topic distributions."""
    sampled = mix_corpus(
        read_corpus_table(spark, data_dir, "documents"),
        "topic",
        "n_tokens",
        "sampling_probability",
    )
    return sampled.select(
        "doc_id",
        "source",
        "lang",
        "topic",
        col("n_tokens").cast("bigint"),
        "sampling_probability",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on labels outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(load_training_examples(spark, docs, data_dir, "toxic"))
    return _predict_labels(docs, model.score("text"), TOXICITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram matches with benchmark items, and hash the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the held-out fold."""
    scores = score_with_corpus_model(
        read_corpus_table(spark, data_dir, "documents"), ~in_fold(LANGUAGE_MODEL_FOLD)
    )
    held_out = (~col("is_training")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality(load_training_examples(spark, docs, data_dir, "quality"))
    return _predict_labels(docs, model.score("text"), QUALITY_THRESHOLD)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with their training spans, dropping any that is a prefix of another."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Null text is treated as empty.

    The `law` column names the balancing guarantee: equal row counts. `grown_shard` only applies to key-based sharding.
    """
    content = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        (octet_length(content).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th id, find the 20 other vectors with the highest inner product after quantization."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * QUANTIZATION
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    neighbours = find_top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )
    return neighbours.withColumn("score", col("score").try_cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a WARC record of each page, export the archive as files, and describe the records read back."""
    archive = Archive(spark, scratch_path(spark, "archive"))
    warc_dir = scratch_path(spark, "warc")
    archive.add(
        build_page_records(read_corpus_table(spark, data_dir, "pages"), CRAWL_DATE),
        "pages",
    )
    write_warc(archive.records(), warc_dir)
    return describe_records(read_warc(spark, warc_dir)).drop("record_id", "url")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantized vector's first four whitened components, fitting on the `n` distinct vectors.

    `deviation` is n squared times the exact squared distance from their mean, or null on 64-bit overflow.
    """
    quantized = transform(
        "embedding", lambda x: floor(x.cast("double") * WHITENING_QUANTIZATION)
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_usable("embedding")
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    distinct_vectors = materialize_large(vectors.select("embedding").distinct())
    model = fit_whitening(distinct_vectors, N_COMPONENTS)

    n = lit(model.n_vectors).cast("bigint")
    zero = lit(0).cast("bigint")
    sums = lit(
        [str(total) for total in sum_dimensions(distinct_vectors, "decimal(20,0)")]
    ).try_cast("array<bigint>")
    scaled_diffs = zip_with(
        "embedding",
        sums,
        lambda x, total: try_subtract(try_multiply(n, nvl(x, zero)), total),
    )
    deviation = aggregate(
        scaled_diffs, zero, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    components = posexplode(model.whiten("embedding")).alias("at", "whitened")
    return (
        vectors.withColumn("deviation", deviation)
        .select("*", components)
        .select(
            "vec_id",
            (col("at") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained.tolist()).cast("array<double>"), "at").alias(
                "explained"
            ),
            lit(model.identity_error(distinct_vectors)).alias("identity_error"),
        )
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(CLASSIFIER_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
