"""Daily pipeline steps as standalone queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.commerce import products, profiles
from tallymill.commerce.ingest import SOURCES
from tallymill.commerce.insights import publish_insights
from tallymill.plans.scratch import new_scratch_dir
from tallymill.quality import gate
from tallymill.quality.drift import column_drift
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import read_table

RUN_DATE = date(2025, 7, 1)
PREVIOUS_RUN_DATE = date(2025, 1, 1)
RECENT_SINCE = date(2025, 6, 1)


def _read_standardised(
    spark: SparkSession, data_dir: str, source_name: str
) -> DataFrame:
    source = SOURCES[source_name]
    return source.standardise(read_table(spark, data_dir, source.table))


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.purchases(
        *[_read_standardised(spark, data_dir, name) for name in ("web", "retail")]
    )


def dataset_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return quality metrics per source; `gate_passed` indicates if the run can proceed."""
    datasets = {
        name: source.dataset(_read_standardised(spark, data_dir, name))
        for name, source in SOURCES.items()
    }
    log_table = StoredTable(spark, new_scratch_dir(spark, "quality-log"))
    return gate.log_quality_results(
        gate.evaluate_quality(datasets), log_table, RUN_DATE
    )


def product_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in web transactions that are missing from the catalogue."""
    web_df = read_table(spark, data_dir, "web_transactions")
    return products.product_references(
        web_df, read_table(spark, data_dir, "stg_products")
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return cross-channel customer profiles with RFM scores and segments."""
    table = StoredTable(spark, new_scratch_dir(spark, "customer-profiles"))
    return table.replace(
        profiles.customer_profiles(_read_purchases(spark, data_dir), RUN_DATE)
    )


def customer_analytics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics table after an initial full load and an upsert of active customers."""
    purchases_df = _read_purchases(spark, data_dir)
    output_dir = new_scratch_dir(spark, "commerce")
    profiles.refresh_analytics(purchases_df, output_dir, PREVIOUS_RUN_DATE)
    return profiles.refresh_analytics(
        purchases_df, output_dir, RUN_DATE, active_since=PREVIOUS_RUN_DATE
    )


def web_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return units, revenue and revenue per customer for products sold on the web."""
    web_df, products_df = (
        _read_standardised(spark, data_dir, name) for name in ("web", "products")
    )
    table = StoredTable(spark, new_scratch_dir(spark, "product-performance"))
    return table.replace(products.product_performance(web_df, products_df))


def customer_segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the insights report and return the segments with their shares and recommendations."""
    profiles_df = profiles.customer_profiles(_read_purchases(spark, data_dir), RUN_DATE)
    return publish_insights(profiles_df, new_scratch_dir(spark, "commerce"), RUN_DATE)


def web_data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution and null-rate drift between recent web transactions and all others."""
    return column_drift(
        _read_standardised(spark, data_dir, "web"),
        is_recent=F.col("transaction_date") >= RECENT_SINCE,
        numbers=["quantity", "unit_price", "total_amount"],
        texts=["status", "category", "sales_region", "payment_method"],
    )
