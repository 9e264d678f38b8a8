"""Build training sequences from raw documents: two quality filters, dedup, mixing and packing."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import stages
from tallymill.llm.corpus import read_corpus
from tallymill.plans.scratch import materialize

STAGES = [
    ("quality_classifier", stages.keep_classified_good),
    ("quality_rules", stages.keep_within_rules),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("source_mixing", stages.repeat_as_mixed),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and mix the documents in `sf_dir`, and return their token IDs packed into sequences.

    Each stage's output is materialised as Parquet on shared storage and read by the next stage.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
