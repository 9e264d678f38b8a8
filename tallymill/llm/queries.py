"""Queries that run each corpus operator on its full input table with production settings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import recipe, search, token_files, warc
from tallymill.llm.chat import format_chats
from tallymill.llm.corpus import read_corpus
from tallymill.llm.packing import pack_chunks
from tallymill.llm.simhash import as_hex
from tallymill.llm.tokens import Encoding
from tallymill.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from tallymill.plans.scratch import materialize, new_scratch_dir
from tallymill.sources.tables import create_literal_df

FILE_TOKENIZER = "word_bpe_49k.json"
# The pages table has no crawl timestamp, so use a fixed one.
CRAWLED_AT = datetime(2025, 7, 1)
URL_RULES = (
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source target and number of words sampled into the mix."""
    return recipe.mixed(read_corpus(spark, data_dir, "documents")).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tokenized document chunk with its position in a 1,024-token sequence."""
    chunks = recipe.pieces(read_corpus(spark, data_dir, "documents"))
    return pack_chunks(chunks.drop("ids"), recipe.SEQUENCE_CAPACITY)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as canonical JSON, with no tool schemas declared."""
    return format_chats(read_corpus(spark, data_dir, "conversations"), schemas={})


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and classification from its text and site."""
    return recipe.run_quality_classifier(
        spark, read_corpus(spark, data_dir, "documents"), data_dir
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC and return each payload's size, digest and original record."""
    pages = read_corpus(spark, data_dir, "pages")
    index = warc.write_archive(pages, new_scratch_dir(spark, "archive"), CRAWLED_AT)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = warc.read_records(index).withColumns(payload_cols).drop("payload", "url")
    records = materialize(records, "records")
    resolved = warc.resolve_revisits(records, records, list(payload_cols))
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 20th document."""
    documents = read_corpus(spark, data_dir, "documents")
    index_dir = new_scratch_dir(spark, "index")
    search.build_index(documents, index_dir)
    query_docs = documents.filter(F.col("doc_id") % 20 == 0)
    return search.search(
        query_docs.select(F.col("doc_id").alias("query_id"), "text"), index_dir, k=10
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through flat token files and return offsets, lengths and checksums."""
    documents = read_corpus(spark, data_dir, "documents")
    token_dir = new_scratch_dir(spark, "tokens")
    token_files.write_token_files(
        documents, token_dir, Encoding.load(FILE_TOKENIZER, recipe.END_ID)
    )
    tokenized_docs = token_files.read_token_files(spark, token_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and longest matching rule, and whether it is allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = recipe.grouped(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics, estimated host failure rate and filter decision."""
    return recipe.apply_default_rules(read_corpus(spark, data_dir, "documents"))
