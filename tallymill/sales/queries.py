"""Sales queries over the staging tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.profile import key_skew
from tallymill.plans.scratch import new_scratch_dir
from tallymill.sales import (
    anomalies,
    breakdowns,
    churn,
    customers,
    forecast,
    reach,
    trends,
)
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import read_table
from tallymill.warehouse.dimensions import (
    customer_members,
    product_members,
    store_members,
)
from tallymill.warehouse.facts import parse_sales_lines_in_calendar, parse_sales_lines
from tallymill.warehouse.load import Warehouse

REPORT_DATE = date(2025, 7, 1)
CHURN_CUTOFF = date(2025, 4, 1)
FORECAST_CUTOFF = date(2025, 6, 2)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sales_lines(read_table(spark, data_dir, "stg_sales"))


def _read_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sales_lines_in_calendar(read_table(spark, data_dir, "stg_sales"))


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_members(read_table(spark, data_dir, "stg_customers"))


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_members(read_table(spark, data_dir, "stg_products"))


def _read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_members(read_table(spark, data_dir, "stg_stores"))


def sales_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales, customers, transactions and mean line value per month."""
    lines = _read_dated_lines(spark, data_dir)
    return trends.monthly_trend(lines, _read_customers(spark, data_dir))


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with a seven-day rolling average and week-over-week growth."""
    lines = _read_dated_lines(spark, data_dir)
    return trends.daily_trend(lines, _read_customers(spark, data_dir))


def sales_weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday sales."""
    lines = _read_dated_lines(spark, data_dir)
    return trends.weekend_split(lines, _read_customers(spark, data_dir))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's growth in revenue and units over its previous month with sales."""
    lines = _read_dated_lines(spark, data_dir)
    return trends.product_growth(lines, _read_products(spark, data_dir))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and distinct customers for each product sold."""
    lines = _read_lines(spark, data_dir)
    return breakdowns.by_product(
        lines, _read_products(spark, data_dir), _read_customers(spark, data_dir)
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, revenue, units and mean price per top-level category."""
    lines = _read_lines(spark, data_dir)
    return breakdowns.by_category(lines, _read_products(spark, data_dir))


def sales_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchasing customers, spend and units per customer segment."""
    lines = _read_lines(spark, data_dir)
    return breakdowns.by_customer_segment(lines, _read_customers(spark, data_dir))


def sales_by_customer_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchasing customers and revenue per state and city."""
    lines = _read_lines(spark, data_dir)
    return breakdowns.by_customer_city(lines, _read_customers(spark, data_dir))


def sales_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, revenue and discounts per payment method."""
    return breakdowns.by_payment_method(_read_lines(spark, data_dir))


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's city, state, sales, customers and sales per square foot."""
    lines = _read_lines(spark, data_dir)
    return breakdowns.by_store(
        lines, _read_stores(spark, data_dir), _read_customers(spark, data_dir)
    )


def store_efficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by revenue, revenue per square foot and mean line value."""
    lines = _read_dated_lines(spark, data_dir)
    return breakdowns.store_ranking(
        lines, _read_stores(spark, data_dir), _read_customers(spark, data_dir)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return breakdowns.abc_classes(_read_lines(spark, data_dir))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion's discount cost, revenue and lift over non-promotional sales."""
    lines = _read_lines(spark, data_dir)
    return breakdowns.promotion_effects(lines, _read_customers(spark, data_dir))


def customer_rfm_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify customers by recency, frequency and monetary value (RFM)."""
    lines = _read_dated_lines(spark, data_dir)
    return customers.rfm_classes(lines, _read_customers(spark, data_dir), REPORT_DATE)


def customer_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into high, medium and low value, plus a segment for recent buyers."""
    lines = _read_dated_lines(spark, data_dir)
    return customers.behaviour_segments(
        lines, _read_customers(spark, data_dir), REPORT_DATE
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-year retention by month of first purchase."""
    lines = _read_dated_lines(spark, data_dir)
    return customers.cohort_retention(lines, _read_customers(spark, data_dir))


def customer_churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 90-day churn probability and actual outcome."""
    lines = _read_dated_lines(spark, data_dir)
    return churn.churn_probabilities(
        lines, _read_customers(spark, data_dir), CHURN_CUTOFF
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week daily revenue forecast with a naive baseline and actuals."""
    return forecast.revenue_forecast(
        _read_dated_lines(spark, data_dir), FORECAST_CUTOFF
    )


def sales_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous lines and trading days with their observed and expected values."""
    return anomalies.detect_anomalies(_read_lines(spark, data_dir))


def keyed_sales_typing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag manually entered prices and quantities that are outliers for the product's POS sales."""
    manual_lines = parse_sales_lines(read_table(spark, data_dir, "keyed_sales"))
    return anomalies.detect_line_anomalies(
        manual_lines, trusted=_read_lines(spark, data_dir)
    ).drop("scope")


def holiday_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every day in the date dimension, comparing holidays with non-holidays."""
    date_dim = Warehouse(spark, new_scratch_dir(spark, "warehouse")).load_calendar(
        REPORT_DATE
    )
    return trends.holiday_sales(_read_dated_lines(spark, data_dir), date_dim)


def sales_distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, month, year and overall from stored daily sketches."""
    table = StoredTable(spark, new_scratch_dir(spark, "daily-customers"))
    sketches = table.replace(reach.daily_sketches(_read_dated_lines(spark, data_dir)))
    return reach.customers_per_period(sketches)


def sales_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile join key skew in the staged sales lines."""
    join_keys = ["transaction_id", "customer_id", "product_id", "store_id"]
    return key_skew(read_table(spark, data_dir, "stg_sales"), join_keys)
