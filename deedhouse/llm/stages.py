"""Pipeline stages from raw documents to training shards. Each takes the session, documents and data directory.

Every stage preserves its input columns; the last one adds two more. Empty input produces empty output. Texts are never
truncated, so each must fit in task memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedhouse.llm.decontamination import drop_contaminated
from deedhouse.llm.frames import get_unused_column_name, materialize_large
from deedhouse.llm.jaccard import drop_near_duplicates
from deedhouse.llm.mixing import Marginal, count_words, mix_to_targets
from deedhouse.llm.quality import train_quality
from deedhouse.llm.sharding import shuffle_into_shards
from deedhouse.llm.tables import read_corpus_table, load_training_examples
from deedhouse.llm.topics import fit_topics

# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3
N_SHARDS = 40


def mix_corpus(
    docs: DataFrame, topic_col: str, n_words_col: str, probability_col: str
) -> DataFrame:
    """Sample half the corpus by word count, flattening topic, language and source shares to upweight small groups.

    The `*_col` arguments name the added columns. Topics and word counts are computed once and materialized.
    """
    enriched_df = materialize_large(
        docs.withColumns(
            {topic_col: fit_topics(docs).of("text"), n_words_col: count_words("text")}
        )
    )
    marginals = [Marginal(topic_col), Marginal("lang"), Marginal("source")]
    return mix_to_targets(
        enriched_df, marginals, col(n_words_col), output=probability_col
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents that score below the threshold.

    Null and blank texts are also dropped, as they have no content to score. Duplicate rows are kept or dropped together.
    """
    model = train_quality(load_training_examples(spark, docs, data_dir, "quality"))
    return docs.filter(
        col("text").rlike(r"\S") & (model.score("text") >= QUALITY_THRESHOLD)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest ID per group.

    Null and blank texts are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and blank texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Apply `mix_corpus` and drop its temporary columns.

    A null topic, language or source is its own category. Duplicate rows are kept or dropped together.
    """
    temp_cols = [
        get_unused_column_name(docs, name)
        for name in ("topic", "n_words", "probability")
    ]
    return mix_corpus(docs, *temp_cols).drop(*temp_cols)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all rows, including nulls and duplicates, and add `shard` and `slot` columns.

    Existing columns with those names are preserved by adding underscores to their names.
    """
    renames = {
        name: get_unused_column_name(docs, name.lower())
        for name in docs.columns
        if name.lower() in ("shard", "slot")
    }
    return shuffle_into_shards(docs.withColumnsRenamed(renames), N_SHARDS)
