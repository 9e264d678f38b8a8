"""Listing reports over the `stg_products` table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from tallymill.listings.documents import import_documents
from tallymill.listings.search import search
from tallymill.plans.scratch import new_scratch_dir
from tallymill.sources.tables import read_table

SEARCH_TERMS = ("wireless", "bluetooth", "phone")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_products")


def product_document_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the nested product documents and return them without raw data or audit columns."""
    now = datetime.now(UTC).replace(tzinfo=None)
    output_dir = new_scratch_dir(spark, "listings")
    documents_df = import_documents(
        _read_feed(spark, data_dir), output_dir, "marketplace_export", now
    )
    return documents_df.drop("original_data", "source", "imported_at")
