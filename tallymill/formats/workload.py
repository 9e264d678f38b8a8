"""Five representative queries on raw web transactions for benchmarking file formats."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import money_mean, money_sum
from tallymill.functions.parsing import parse_amount, parse_date


def build_benchmark_queries(
    region: str, category: str, since: date
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Build the filter, projection, date range, group-by and combined queries, keyed by name."""
    transaction_date = parse_date("transaction_date")
    # Compare the raw string so predicate pushdown can skip Parquet row groups.
    is_recent = (
        F.col("transaction_date") >= since.isoformat()
    ) & transaction_date.isNotNull()
    in_category = (F.col("category") == category) & F.col("sales_region").isNotNull()
    return {
        "filter": _build_totals_query(F.col("sales_region") == region),
        "columns": _build_totals_query(F.lit(True)),
        "date_range": _build_totals_query(is_recent),
        "by_category": _build_totals_query(
            F.col("category").isNotNull(), F.col("category").alias("label")
        ),
        "monthly_regions": _build_totals_query(
            in_category & transaction_date.isNotNull(),
            F.col("sales_region").alias("label"),
            F.month(transaction_date).alias("month_number"),
        ),
    }


def _build_totals_query(
    condition: Column, *group_keys: Column
) -> Callable[[DataFrame], DataFrame]:
    amount = parse_amount("total_amount", signed=True)
    aggregations = [
        F.count("*").alias("row_count"),
        money_sum("amount").alias("amount_total"),
        money_mean("amount").alias("amount_mean"),
    ]

    def aggregate_totals(transactions_df: DataFrame) -> DataFrame:
        filtered_df = transactions_df.filter(condition).withColumn("amount", amount)
        return filtered_df.groupBy(*group_keys).agg(*aggregations)

    return aggregate_totals
