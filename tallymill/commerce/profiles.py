"""Build customer profiles across both sales channels and maintain the customer analytics table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_columns, record
from tallymill.functions.labels import label_by_lower_bound
from tallymill.functions.numbers import MONEY, money_sum, or_zero, rounded_ratio
from tallymill.operators.keyed import upsert
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.plans.runlog import LoggedRun
from tallymill.plans.scratch import materialize
from tallymill.sources.stored import StoredTable

SEGMENTS = {
    "Champions": 544,
    "Loyal Customers": 334,
    "Potential Loyalists": 244,
    "At Risk": 144,
}
"""Minimum three-digit RFM (recency, frequency, monetary) score for each segment."""

ANALYTICS_COLUMNS = (
    "customer_id",
    "total_orders",
    "total_spent",
    "last_order_date",
    "days_since_last_order",
)


def purchases(web_df: DataFrame, retail_df: DataFrame) -> DataFrame:
    """Union standardised web transactions and retail order lines, dropping null customer IDs."""
    columns = ("customer_id", "day", "amount")
    transactions_df = web_df.select(
        "customer_id", "transaction_date", "total_amount"
    ).toDF(*columns)
    order_lines_df = retail_df.select("customer_id", "order_date", "sales_amount").toDF(
        *columns
    )
    return transactions_df.unionByName(order_lines_df).filter(
        F.col("customer_id").isNotNull()
    )


def customer_figures(purchases_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate order metrics per customer with a dated purchase. Each metric ignores nulls."""
    avg_order_value = rounded_ratio(F.sum("amount"), F.count("amount")).cast(
        "decimal(12,2)"
    )
    return (
        purchases_df.groupBy("customer_id")
        .agg(
            F.count("amount").alias("total_orders"),
            or_zero(money_sum("amount")).alias("total_spent"),
            avg_order_value.alias("avg_order_value"),
            F.min("day").alias("first_order_date"),
            F.max("day").alias("last_order_date"),
            F.datediff(F.lit(as_of), F.max("day")).alias("days_since_last_order"),
        )
        .filter(F.col("last_order_date").isNotNull())
    )


def customer_profiles(purchases_df: DataFrame, as_of: date) -> DataFrame:
    """Return customer metrics with RFM quintile scores (1 to 5) and the resulting segment.

    Ties in recency or spend get the same score. Ties in order count are common, so they are
    broken by customer ID to keep the five frequency buckets the same size.
    """
    metrics_df = materialize(customer_figures(purchases_df, as_of), "customer-figures")
    no_tie_break = F.lit("")
    quintiles = _quintile_scores(
        metrics_df,
        {
            "days_since_last_order": no_tie_break,
            "total_orders": F.col("customer_id"),
            "total_spent": no_tie_break,
        },
    )
    scores = {
        "recency_score": 6 - quintiles["days_since_last_order"],
        "frequency_score": quintiles["total_orders"],
        "monetary_score": quintiles["total_spent"],
    }
    rfm_score = F.expr("recency_score * 100 + frequency_score * 10 + monetary_score")
    segment = label_by_lower_bound(rfm_score, SEGMENTS, "Lost Customers")
    return metrics_df.withColumns(scores).withColumn("customer_segment", segment)


def _quintile_scores(
    metrics_df: DataFrame, tie_breaks: dict[str, Column]
) -> dict[str, Column]:
    """Score each metric as 1 plus the number of exact quintile boundaries below the row's value.

    An interpolated boundary is below an observed value if and only if its lower neighbour is.
    A single distributed sort finds those neighbours, so only four rows per metric are collected.
    """
    sort_keys = {
        name: record(value=F.col(name).cast(MONEY), tie_break=tie_break)
        for name, tie_break in tie_breaks.items()
    }
    exploded_df = metrics_df.select(F.posexplode(F.array(*sort_keys.values()))).select(
        "pos", "col.*"
    )
    ordered = order_rows(exploded_df, ["value", "tie_break"], within=["pos"])
    row_count = ordered.count // len(sort_keys)
    positions = {
        name: [
            index * row_count + (row_count - 1) * k // 5 + 1
            for k in range(1, 5)
            if row_count
        ]
        for index, name in enumerate(sort_keys)
    }
    all_positions = [
        pos for metric_positions in positions.values() for pos in metric_positions
    ]
    boundaries = {
        row[POSITION]: record(
            value=F.lit(row.value).cast(MONEY), tie_break=F.lit(row.tie_break)
        )
        for row in ordered.rows.filter(F.col(POSITION).isin(all_positions)).collect()
    }
    return {
        name: 1
        + sum_columns(
            (boundaries[pos] < sort_key).cast("int") for pos in positions[name]
        )
        for name, sort_key in sort_keys.items()
    }


def upsert_analytics(
    metrics_df: DataFrame, output_dir: str, run_date: date
) -> DataFrame:
    """Upsert customer metrics into `customer_analytics` and return the full table.

    Customers absent from `metrics_df` are unchanged. `created_on` and `updated_on` are the dates
    of the first and latest runs that upserted the customer.
    """
    table = StoredTable(metrics_df.sparkSession, f"{output_dir}/customer_analytics")
    audit_columns = {"created_on": F.lit(run_date), "updated_on": F.lit(run_date)}
    updates_df = metrics_df.select(*ANALYTICS_COLUMNS).withColumns(audit_columns)
    return table.replace(
        upsert(table.read_if_present(), updates_df, "customer_id", ["created_on"])
    )


def refresh_analytics(
    purchases_df: DataFrame,
    output_dir: str,
    run_date: date,
    active_since: date | None = None,
) -> DataFrame:
    """Recompute metrics from all purchases before `run_date`, upsert them and log the run.

    If `active_since` is set, only customers with a purchase on or after that date are upserted.
    """
    spark = purchases_df.sparkSession
    metrics_df = customer_figures(
        purchases_df.filter(F.col("day") < run_date), run_date
    )
    if active_since:
        metrics_df = metrics_df.filter(F.col("last_order_date") >= active_since)
    with LoggedRun(spark, output_dir, f"analytics-{run_date}") as run:
        analytics_df = upsert_analytics(metrics_df, output_dir, run_date)
        run.records = analytics_df.filter(F.col("updated_on") == run_date).count()
    return analytics_df
