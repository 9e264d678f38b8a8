"""Production operator settings shared by the queries and the pipeline.

The documents table has no URLs, so a document's source is used as its host and its language as
the URL path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.classifier import fit_classifier
from tallymill.llm.corpus import read_corpus, word_count
from tallymill.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from tallymill.llm.packing import SequenceCapacity, chunk_documents
from tallymill.llm.rules import apply_rules
from tallymill.llm.simhash import group_near_duplicates
from tallymill.llm.site_quality import classify_documents
from tallymill.llm.tokens import Encoding

END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_CAPACITY = SequenceCapacity(tokens=1024)


def run_quality_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a quality classifier on the labelled documents in `data_dir` and classify `documents`."""
    examples, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_classifier(examples, labels, max_examples=20_000)
    return classify_documents(documents, classifier, host="source", path="lang")


def apply_default_rules(documents: DataFrame) -> DataFrame:
    """Evaluate documents against the default quality rules."""
    return apply_rules(documents, host="source")


def grouped(documents: DataFrame) -> DataFrame:
    """Group near duplicates by SimHash of 3-word shingles, linking at Hamming distance <= 2."""
    return group_near_duplicates(documents, shingle_words=3, max_distance=2)


def mixed(documents: DataFrame) -> MixPlan:
    """Plan a mix of 150% of all words, with cyclic source weights 3, 1, 2 and up to two epochs."""
    weights = assign_cyclic_weights(documents, (3, 1, 2))
    return mix_sources(documents, word_count("text"), weights, volume=1.5, max_epochs=2)


def pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, adding the `ids_crc32` checksum."""
    chunks = chunk_documents(
        documents, Encoding.load(PACKING_TOKENIZER, END_ID), SEQUENCE_CAPACITY.tokens
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
