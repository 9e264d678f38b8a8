"""Retail report queries over the `retail_orders` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.profile import describe_numeric_columns
from tallymill.plans.scratch import new_scratch_dir
from tallymill.retail import reports
from tallymill.retail.etl import refresh_monthly_summary
from tallymill.retail.lines import enrich
from tallymill.retail.star import StarSchema
from tallymill.sources.tables import read_table

HIGH_VALUE_SALES = 1000


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(read_table(spark, data_dir, "retail_orders"))


def retail_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly summary of lines, customers, sales, profit and margin."""
    return refresh_monthly_summary(
        _read_lines(spark, data_dir), new_scratch_dir(spark, "retail")
    )


def retail_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, margin and shipping time per category."""
    return reports.category_performance(_read_lines(spark, data_dir))


def retail_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, sales and profit for all customers by name, segment and region."""
    return reports.customer_totals(_read_lines(spark, data_dir))


def retail_business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall totals, sales by region and the top five products by sales."""
    return reports.business_report(_read_lines(spark, data_dir))


def retail_customer_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by sales and assign them to deciles."""
    return reports.customer_deciles(_read_lines(spark, data_dir))


def retail_line_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with the previous line's sales and a seven-row moving average by date."""
    return reports.line_moving_average(_read_lines(spark, data_dir))


def retail_high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with total sales above 1000."""
    return reports.high_value_customers(_read_lines(spark, data_dir), HIGH_VALUE_SALES)


def retail_export_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's date range, totals and distinct order, customer and product counts."""
    return reports.export_overview(_read_lines(spark, data_dir))


def retail_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, min, max and exact quartiles of the four measures."""
    measures = ["sales_amount", "quantity", "discount_rate", "profit_amount"]
    return describe_numeric_columns(
        read_table(spark, data_dir, "retail_orders"), measures
    )


def retail_star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return the fact rows joined to their dimension attributes."""
    star = StarSchema(spark, new_scratch_dir(spark, "retail-star"))
    star.load(read_table(spark, data_dir, "retail_orders"))
    return star.described_facts().select(
        "row_id",
        "customer_key",
        "product_key",
        "geography_key",
        "ship_mode_key",
        "customer_name",
        "product_name",
        "order_date_key",
        "ship_date_key",
        "fiscal_quarter",
        "ship_days",
        "sales_amount",
        "cost_amount",
    )
