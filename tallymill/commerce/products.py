"""Web sales metrics and referential integrity checks for catalogue products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import money_sum, or_zero, rounded_ratio
from tallymill.quality.integrity import key_coverage


def product_performance(web_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Aggregate units, revenue and customers per categorised product, for any transaction status."""
    revenue = or_zero(money_sum("total_amount"))
    customer_count = F.count_distinct("customer_id")
    avg_order_value = rounded_ratio(revenue, F.count("total_amount"))
    sales_df = web_df.groupBy("product_id").agg(
        or_zero(F.sum("quantity")).alias("total_quantity_sold"),
        revenue.alias("total_revenue"),
        avg_order_value.cast("decimal(12,2)").alias("avg_order_value"),
        customer_count.alias("unique_customers"),
        rounded_ratio(revenue, customer_count)
        .cast("decimal(20,2)")
        .alias("revenue_per_customer"),
    )
    catalogue_df = products_df.select("product_id", "category", "price_tier").dropna(
        subset="category"
    )
    return catalogue_df.join(sales_df, "product_id")


def product_references(web_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Check product IDs in web transactions against the catalogue and return a one-row summary."""
    coverage_df = key_coverage(web_df, products_df, "product_id")
    return coverage_df.toDF("total_products", "missing_product_count", "score")
