"""Warehouse queries over a data directory. Each builds its tables in a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.scratch import new_scratch_dir
from tallymill.sources.tables import read_table
from tallymill.warehouse import facts
from tallymill.warehouse.calendar import UNKNOWN_DATE_KEY
from tallymill.warehouse.dimensions import (
    CUSTOMERS,
    DIMENSIONS,
    PRODUCTS,
    STORES,
    UNKNOWN_KEY,
    Dimension,
)
from tallymill.warehouse.load import SUMMARIES, Feeds, Warehouse
from tallymill.warehouse.staging import FEED_FILES
from tallymill.warehouse.versions import aggregate_sales_by_version

LOAD_DATE = date(2025, 7, 1)


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_dir(spark, "warehouse"))


def _read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return {name: read_table(spark, data_dir, name) for name in FEED_FILES}


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    feed = read_table(spark, data_dir, dimension.feed)
    dim_df = (
        _create_temp_warehouse(spark)
        .load_dimension(dimension, feed)
        .drop("source_row_no")
    )
    key_columns = [dimension.id_column, dimension.key_column]
    known_members = dim_df.filter(F.col(dimension.key_column) != UNKNOWN_KEY)
    return known_members.select(
        *key_columns, *[name for name in dim_df.columns if name not in key_columns]
    )


def _load_summaries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the summary and return it with the stores. Only keys are needed, so no dimension is written."""
    feeds = _read_feeds(spark, data_dir)
    dimensions = {dim: dim.additions(None, feeds[dim.feed]) for dim in DIMENSIONS}
    summary = facts.build_daily_store_summary_from_lines(
        facts.parse_sales_lines(feeds["stg_sales"]), dimensions
    )
    return (
        _create_temp_warehouse(spark).table(SUMMARIES).replace(summary),
        dimensions[STORES],
    )


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, dimensions, facts and summaries, and return row counts and control totals."""
    return _create_temp_warehouse(spark).load_all(
        _read_feeds(spark, data_dir), LOAD_DATE
    )


def warehouse_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension, taking the current month from the latest sales load."""
    latest_load_date = F.max("load_timestamp").cast("date")
    today = read_table(spark, data_dir, "stg_sales").agg(latest_load_date).first()[0]
    dates_df = (
        _create_temp_warehouse(spark)
        .load_calendar(today)
        .filter(F.col("date_key") != UNKNOWN_DATE_KEY)
    )
    relative_flags = ("is_current_day", "is_current_quarter", "is_current_year")
    return dates_df.drop("fiscal_month", *relative_flags, "is_holiday", "holiday_name")


def warehouse_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension, with each customer's first record and a stable surrogate key."""
    return _load_dimension(spark, data_dir, CUSTOMERS).drop(
        "first_name", "last_name", "address"
    )


def warehouse_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension, with parsed prices and launch dates and the top-level category."""
    return _load_dimension(spark, data_dir, PRODUCTS)


def warehouse_store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store dimension, with parsed floor areas and opening dates."""
    return _load_dimension(spark, data_dir, STORES)


def warehouse_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD Type 2 history: every customer version with its effective date range."""
    return _create_temp_warehouse(spark).load_customer_history(
        read_table(spark, data_dir, "stg_customers")
    )


def warehouse_customer_version_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales loaded while each customer version was effective, and lifetime sales if current."""
    warehouse = _create_temp_warehouse(spark)
    versions = warehouse.load_customer_versions(
        read_table(spark, data_dir, "stg_customers")
    )
    version_facts = warehouse.load_version_facts(
        read_table(spark, data_dir, "stg_sales")
    )
    return aggregate_sales_by_version(version_facts, versions)


def warehouse_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales facts and return them with surrogate keys resolved to natural keys."""
    warehouse = _create_temp_warehouse(spark)
    feeds = _read_feeds(spark, data_dir)
    dimensions = warehouse.load_dimensions(feeds)
    return facts.with_natural_keys(
        warehouse.load_facts(feeds["stg_sales"]), dimensions
    ).select(
        "transaction_id",
        "line_item_number",
        "date_key",
        "customer_id",
        "product_id",
        "store_id",
        "quantity_sold",
        "unit_price",
        "discount_amount",
        "gross_amount",
        "net_amount",
        "payment_method",
        "promotion_code",
    )


def warehouse_daily_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the summary of sales, cost and profit by date and store."""
    summary, stores = _load_summaries(spark, data_dir)
    measures = summary.drop("date_key", "store_key").columns
    return facts.with_natural_keys(summary, {STORES: stores}).select(
        "date_key", "store_id", *measures
    )


def warehouse_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide daily sales, rolled up from the daily store summary table."""
    summary, _ = _load_summaries(spark, data_dir)
    return facts.build_daily_rollup(summary)
