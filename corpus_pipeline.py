"""Build shuffled training shards from raw documents: quality filtering, deduplication, decontamination and mixing."""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.llm import stages
from deedhouse.llm.tables import read_corpus_table
from deedhouse.sources.folders import materialize

PIPELINE_STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.keep_uncontaminated),
    ("mixing", stages.mix_sources),
    ("sharding", stages.deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
