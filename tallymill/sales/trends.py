"""Sales trends. Line items are attributed to their sale date, even if they arrive late.

Window functions here run over daily or monthly aggregates, never over individual line items.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import day_type, month_name
from tallymill.functions.numbers import (
    growth_percent,
    money_sum,
    or_zero,
    ratio,
    rounded_ratio,
)
from tallymill.sales.breakdowns import PRODUCT_ATTRIBUTES
from tallymill.sales.totals import aggregate_sales
from tallymill.warehouse.facts import filter_to_calendar


def monthly_trend(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return monthly net sales, customer and transaction counts, and average line item value."""
    lines_with_month = filter_to_calendar(lines).withColumn(
        "month", F.trunc("sale_date", "month")
    )
    return aggregate_sales(lines_with_month, customers, ["month"]).select(
        F.year("month").alias("year_number"),
        F.month("month").alias("month_number"),
        month_name("month").alias("month_name"),
        F.col("net_amount").alias("total_sales"),
        F.col("customers").alias("unique_customers"),
        F.col("transactions").alias("total_transactions"),
        ratio("net_amount", "lines").alias("avg_transaction_value"),
    )


def weekend_split(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare weekend and weekday sales. A customer may be counted in both groups."""
    lines_with_day_type = filter_to_calendar(lines).withColumn(
        "day_type", day_type("sale_date")
    )
    return aggregate_sales(lines_with_day_type, customers, ["day_type"]).select(
        "day_type",
        "transactions",
        F.col("net_amount").alias("total_sales"),
        ratio("net_amount", "lines").alias("avg_transaction_value"),
        F.col("customers").alias("unique_customers"),
    )


def daily_trend(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return daily revenue with its rolling average and growth over seven trading days.

    Windows are row-based and days without sales have no row, so gaps shift the "last week" lag.
    """
    date_window = Window.orderBy("sale_date")
    rolling_window = date_window.rowsBetween(-6, Window.currentRow)
    revenue = F.col("net_amount")
    rolling_mean = rounded_ratio(
        F.sum(revenue).over(rolling_window), F.count("*").over(rolling_window)
    )
    trend = aggregate_sales(filter_to_calendar(lines), customers, ["sale_date"]).select(
        F.col("sale_date").alias("date_actual"),
        day_type("sale_date").alias("day_type"),
        revenue.alias("daily_revenue"),
        F.col("transactions").alias("daily_transactions"),
        F.col("customers").alias("daily_customers"),
        rolling_mean.cast("double").alias("rolling_7day_avg"),
        F.lag(revenue, 7).over(date_window).alias("same_day_last_week"),
    )
    growth = growth_percent("daily_revenue", "same_day_last_week")
    return trend.withColumn("week_over_week_growth", growth)


def product_growth(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's monthly revenue and quantity to its previous month with sales."""
    monthly_sales = (
        filter_to_calendar(lines)
        .groupBy("product_id", F.trunc("sale_date", "month").alias("month"))
        .agg(
            F.sum("net_amount").alias("revenue"),
            F.sum("quantity_sold").alias("quantity"),
        )
        .join(products.select("product_id", *PRODUCT_ATTRIBUTES), "product_id")
        .groupBy(*PRODUCT_ATTRIBUTES, "month")
        .agg(money_sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    )
    product_window = Window.partitionBy(*PRODUCT_ATTRIBUTES).orderBy("month")
    lag_columns = {
        f"earlier_{name}": F.lag(name).over(product_window)
        for name in ("revenue", "quantity")
    }
    return (
        monthly_sales.withColumns(lag_columns)
        .filter(F.col("earlier_revenue").isNotNull())
        .select(
            *PRODUCT_ATTRIBUTES,
            F.year("month").alias("year_number"),
            F.month("month").alias("month_number"),
            F.col("revenue").alias("monthly_revenue"),
            F.col("quantity").alias("monthly_quantity"),
            F.col("earlier_revenue").alias("previous_month_revenue"),
            growth_percent("revenue", "earlier_revenue").alias(
                "revenue_growth_percent"
            ),
            growth_percent("quantity", "earlier_quantity").alias(
                "quantity_growth_percent"
            ),
        )
    )


def holiday_sales(
    lines: DataFrame, dim_date: DataFrame, lookback_weeks: int = 4
) -> DataFrame:
    """Return the line count and net sales for each date in the date dimension, defaulting to 0.

    For holidays, `usual_sales` is the average for the same weekday over the previous
    `lookback_weeks` weeks, excluding other holidays and days without sales.
    """
    daily_sales = lines.groupBy(F.col("sale_date").alias("date_actual")).agg(
        F.count("*").alias("line_count"), money_sum("net_amount").alias("net_sales")
    )
    day = F.col("date_actual")
    is_holiday = F.col("is_holiday")
    net_sales = F.col("net_sales")
    lookback_window = (
        Window.partitionBy(F.weekday(day)).orderBy(day).rowsBetween(-lookback_weeks, -1)
    )
    non_holiday_sales = F.when(~is_holiday, net_sales)
    avg_sales = ratio(
        F.sum(non_holiday_sales).over(lookback_window),
        F.count(non_holiday_sales).over(lookback_window),
    )
    baseline_sales = F.when(is_holiday, avg_sales)
    return (
        dim_date.filter(day.isNotNull())
        .join(daily_sales, "date_actual", "left")
        .select(
            day,
            is_holiday,
            "holiday_name",
            or_zero("line_count").alias("line_count"),
            or_zero(net_sales).alias("net_sales"),
            baseline_sales.alias("usual_sales"),
            F.when(baseline_sales > 0, or_zero(net_sales) / baseline_sales).alias(
                "sales_ratio"
            ),
        )
    )
