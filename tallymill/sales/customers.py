"""Customer RFM scoring, value segmentation and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import whole_months_between
from tallymill.functions.labels import (
    first_match,
    label_by_lower_bound,
    label_by_upper_bound,
)
from tallymill.functions.numbers import money_sum, rounded_percent, rounded_ratio
from tallymill.warehouse.facts import filter_to_calendar

# Thresholds per score: maximum days since the last purchase, and minimum total spend.
RECENCY_SCORES = {5: 7, 4: 14, 3: 30, 2: 60}
MONETARY_SCORES = {5: 5000, 4: 2000, 3: 1000, 2: 500}


def purchase_days(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known customer's distinct purchase dates, bounded by the calendar's range."""
    purchase_dates = (
        filter_to_calendar(lines).select("customer_id", "sale_date").distinct()
    )
    return purchase_dates.join(customers.select("customer_id"), "customer_id")


def rfm_classes(lines: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Classify customers by recency, frequency and monetary scores (1 to 5, fixed thresholds)."""
    recency = F.col("recency_score")
    frequency = F.col("frequency_score")
    min_score = F.least(recency, frequency, "monetary_score")
    class_conditions = {
        "Champions": min_score >= 4,
        "Loyal Customers": min_score >= 3,
        "New Customers": (recency >= 4) & (frequency <= 2),
        "At Risk": (recency <= 2) & (frequency >= 3),
        "Lost Customers": recency <= 2,
    }
    rfm_metrics = (
        filter_to_calendar(lines)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sale_date")).alias(
                "days_since_last_purchase"
            ),
            F.count_distinct("sale_date").alias("purchase_frequency"),
            money_sum("net_amount").alias("total_spent"),
        )
    )
    scores = {
        "recency_score": label_by_upper_bound(
            "days_since_last_purchase", RECENCY_SCORES, 1
        ),
        "frequency_score": F.least("purchase_frequency", F.lit(5)).cast("int"),
        "monetary_score": label_by_lower_bound("total_spent", MONETARY_SCORES, 1),
    }
    return (
        customers.select("customer_id", "customer_segment")
        .join(rfm_metrics, "customer_id")
        .withColumns(scores)
        .withColumn(
            "customer_classification", first_match(class_conditions, "Standard")
        )
    )


def behaviour_segments(
    lines: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return each known customer's purchases, spend and value segment for campaign planning."""
    total_spent = F.col("total_spent")
    purchase_count = F.col("total_purchases")
    segment_conditions = {
        "High Value": (total_spent > 500) & (purchase_count > 10),
        "Medium Value": (total_spent > 200) & (purchase_count > 5),
        "Recent": F.datediff(F.lit(as_of), "last_purchase_date") < 30,
    }
    return (
        filter_to_calendar(lines)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_purchase_date"),
            F.count_distinct("transaction_id").alias("total_purchases"),
            money_sum("net_amount").alias("total_spent"),
        )
        .join(customers.select("customer_id"), "customer_id")
        .withColumn(
            "avg_order_value",
            rounded_ratio(total_spent, purchase_count).cast("decimal(20,2)"),
        )
        .withColumn("behaviour_segment", first_match(segment_conditions, "Low Value"))
    )


def cohort_retention(
    lines: DataFrame, customers: DataFrame, max_months: int = 12
) -> DataFrame:
    """Compute monthly retention rates for cohorts defined by month of first purchase.

    Months are completed months since the customer's own first purchase.
    """
    first_purchase_date = F.min("sale_date").over(Window.partitionBy("customer_id"))
    age_column = "months_since_first_purchase"
    active_counts = (
        purchase_days(lines, customers)
        .withColumn("first_day", first_purchase_date)
        .select(
            "customer_id",
            F.trunc("first_day", "month").alias("cohort_month"),
            whole_months_between("first_day", "sale_date").alias(age_column),
        )
        .filter(F.col(age_column) <= max_months)
        .groupBy("cohort_month", age_column)
        .agg(F.count_distinct("customer_id").alias("customers_active"))
    )
    # Every customer is active in month 0, so the maximum active count is the cohort size.
    size = F.max("customers_active").over(Window.partitionBy("cohort_month"))
    cohorts = active_counts.select(
        "cohort_month", age_column, size.alias("cohort_size"), "customers_active"
    )
    rate = rounded_percent("customers_active", "cohort_size").cast("double")
    return cohorts.withColumn("retention_rate", rate)
