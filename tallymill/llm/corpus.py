"""Corpus table schemas and the word-splitting helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.sources.schemas import to_ddl

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, keeping only the columns in its declared schema."""
    return spark.read.schema(to_ddl(CORPUS_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split the text into words, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.size(words(text)).cast("long")
