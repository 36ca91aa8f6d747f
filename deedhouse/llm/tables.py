"""Read corpus tables from a data directory and split documents into folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from deedhouse.llm.training import get_labelled_texts

N_FOLDS = 5
# The classifiers and the language model are each evaluated on a fold held out from their training data.
CLASSIFIER_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `N_FOLDS`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


def load_training_examples(
    spark: SparkSession, docs: DataFrame, data_dir: str, label_col: str
) -> DataFrame:
    """Load the labelled texts, excluding the classifiers' held-out fold."""
    return get_labelled_texts(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~in_fold(CLASSIFIER_FOLD)),
        label_col,
    )
