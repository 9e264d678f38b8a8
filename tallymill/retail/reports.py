"""Summaries and rankings of enriched order lines.

All lines are included, even returns and duplicates, and `total_orders` counts order lines. Names
are matched exactly, and nulls form their own group.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.numbers import (
    floor_div,
    to_cents,
    money_mean,
    money_sum,
    rounded_ratio,
)
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.operators.reshape import merge_summaries, union_with_labels


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        money_sum("sales_amount").alias("total_sales"),
        money_sum("profit_amount").alias("total_profit"),
    ]


def monthly_summary(lines: DataFrame) -> DataFrame:
    """Return line and customer counts, sales, profit and average margin per order month."""
    month = F.trunc("order_date", "month").alias("month_start")
    avg_margin = money_mean("profit_margin").alias("avg_profit_margin")
    return lines.groupBy(month).agg(*_volume_aggregates(), avg_margin)


def category_performance(lines: DataFrame) -> DataFrame:
    """Return sales, profit, average margin and average shipping time per category."""
    return lines.groupBy("category").agg(
        F.count("*").alias("total_orders"),
        money_sum("sales_amount").alias("total_sales"),
        money_sum("profit_amount").alias("total_profit"),
        money_mean("profit_margin").alias("avg_margin"),
        F.avg("days_to_ship").alias("avg_shipping_days"),
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Return line count, sales and profit per customer name, segment and region.

    Different customers that share all three values are aggregated together.
    """
    return lines.groupBy("customer_name", "segment", "sales_region").agg(
        F.count("*").alias("total_orders"),
        money_sum("sales_amount").alias("total_sales"),
        money_mean("sales_amount").alias("avg_order_value"),
        money_sum("profit_amount").alias("total_profit"),
    )


def business_report(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return KPIs in three sections: 'total', per 'region' and per 'top_product'."""
    avg_margin = rounded_ratio(F.sum("profit_margin"), F.count("*")).cast("double")
    measures = [*_volume_aggregates(), avg_margin.alias("avg_profit_margin")]
    best_sellers = (
        lines.groupBy(F.col("product_name").alias("best_seller"))
        .agg(F.sum("sales_amount").alias("sales"))
        .orderBy(F.desc_nulls_last("sales"), F.asc_nulls_last("best_seller"))
        .limit(top_n)
    )
    # Filter to the top products first to avoid a distinct customer count for every other product.
    join_condition = F.col("product_name").eqNullSafe(F.col("best_seller"))
    top_product_lines = lines.join(
        F.broadcast(best_sellers), join_condition, "left_semi"
    )
    sections = {
        "region": lines.groupBy(F.col("sales_region").alias("label")),
        "top_product": top_product_lines.groupBy(F.col("product_name").alias("label")),
        "total": lines.groupBy(),
    }
    return union_with_labels(
        "section", {name: grouped.agg(*measures) for name, grouped in sections.items()}
    )


def export_overview(lines: DataFrame) -> DataFrame:
    """Return a one-row summary of an export: date range, distinct entity counts and totals."""
    totals = lines.agg(
        F.count("*").alias("line_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        money_sum("sales_amount").alias("total_sales"),
        money_sum("profit_amount").alias("total_profit"),
    )
    distinct_counts = [
        lines.agg(F.count_distinct(f"{entity}_id").alias(f"{entity}_count"))
        for entity in ("order", "customer", "product")
    ]
    return merge_summaries(totals, *distinct_counts)


def high_value_customers(lines: DataFrame, threshold: int | Decimal) -> DataFrame:
    """Return the customer IDs whose total sales are strictly above the threshold."""
    totals = lines.groupBy("customer_id").agg(
        money_sum("sales_amount").alias("total_sales")
    )
    return totals.filter(F.col("total_sales") > threshold)


def customer_deciles(lines: DataFrame) -> DataFrame:
    """Rank customer names by sales and assign deciles. Rank 1 and decile 10 have the highest sales.

    Decile sizes differ by at most one, with any extra rows going to the lower deciles.
    """
    totals = lines.groupBy("customer_name").agg(
        money_sum("sales_amount").alias("total_sales")
    )
    sort_order = [F.desc_nulls_last("total_sales"), F.asc_nulls_last("customer_name")]
    ranked = order_rows(totals, sort_order)
    bucket_size, remainder = divmod(ranked.count, 10)
    rows_below = ranked.count - F.col(POSITION)
    bucket = F.when(
        rows_below < remainder * (bucket_size + 1),
        floor_div(rows_below, bucket_size + 1),
    ).otherwise(floor_div(rows_below - remainder, max(bucket_size, 1)))
    with_decile = ranked.rows.withColumn("decile", (bucket + 1).cast("int"))
    return with_decile.withColumnRenamed(POSITION, "sales_rank")


def line_moving_average(lines: DataFrame, window_size: int = 7) -> DataFrame:
    """Return each line with the previous line's sales and a trailing moving average of sales.

    Lines are ordered globally by order date (nulls last), then by `row_id`.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, Window.currentRow)
        return {
            "previous_sales": F.lag("sales_amount").over(window),
            "moving_average": F.avg(to_cents("sales_amount")).over(frame) / 100,
        }

    sales = lines.select("row_id", "order_date", "sales_amount")
    ordered = order_rows(sales, [F.asc_nulls_last("order_date"), "row_id"])
    return ordered.moving(max(window_size - 1, 1), build_window_columns).rows.drop(
        POSITION
    )
