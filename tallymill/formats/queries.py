"""Storage format benchmarks and analyses over the tables in a data directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.formats.advice import rank_formats
from tallymill.formats.categories import write_encoded_table
from tallymill.formats.comparison import compare_queries, run_codec_comparison
from tallymill.formats.narrowing import write_narrowed_table
from tallymill.formats.workload import build_benchmark_queries
from tallymill.operators.reshape import union_with_labels
from tallymill.plans.scratch import new_scratch_dir
from tallymill.plans.together import run_concurrently
from tallymill.sources.tables import read_table


def format_codec_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare size, speed and completeness of web transactions across nine format/codec pairs."""
    transactions_df = read_table(spark, data_dir, "web_transactions")
    return run_codec_comparison(
        transactions_df, "unit_price", new_scratch_dir(spark, "formats")
    )


def cross_format_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results and timings of five queries on web transactions in CSV, JSON and Parquet."""
    queries = build_benchmark_queries(
        region="Coast", category="Electronics", since=date(2024, 6, 1)
    )
    return compare_queries(
        read_table(spark, data_dir, "web_transactions"), queries
    ).select(
        "file_format",
        "query_name",
        "label",
        "month_number",
        "row_count",
        "amount_total",
        "amount_mean",
        "query_seconds",
    )


def campaign_type_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the narrowest safe type and the bytes saved for each `campaign_customers` column."""
    customers_df = read_table(spark, data_dir, "campaign_customers")
    return write_narrowed_table(customers_df, new_scratch_dir(spark, "formats"))


def customer_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category values and codes for the customer tables' low-cardinality string columns."""

    def encode_table(table_name: str) -> DataFrame:
        return write_encoded_table(
            read_table(spark, data_dir, table_name), new_scratch_dir(spark, "formats")
        )

    table_names = ("campaign_customers", "stg_customers")
    category_dfs = run_concurrently(
        spark, [partial(encode_table, name) for name in table_names]
    )
    return union_with_labels("table_name", dict(zip(table_names, category_dfs)))


def format_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four file formats per dataset, listing the requirements for and against each."""
    return rank_formats(read_table(spark, data_dir, "storage_requirements"))
