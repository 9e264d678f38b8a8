"""Aggregations shared by most sales reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import money_sum
from tallymill.operators.reshape import merge_summaries
from tallymill.operators.skew import skew_join


def with_buyer(df: DataFrame, customers: DataFrame, keys_from: DataFrame) -> DataFrame:
    """Add a `buyer` column: the `customer_id` if it exists in the dimension, otherwise null.

    See `operators.skew.skew_join` for `keys_from`.
    """
    customer_lookup = customers.select(
        "customer_id", F.col("customer_id").alias("buyer")
    )
    return skew_join(df, customer_lookup, ["customer_id"], keys_from=keys_from)


def aggregate_sales(
    lines: DataFrame,
    customers: DataFrame,
    group_by: Sequence[str],
    amount_columns: Sequence[str] = ("net_amount",),
) -> DataFrame:
    """Count `lines`, distinct `transactions` and `customers`, and sum the amounts for each group.

    All customers missing from the dimension count as one, as they do in the warehouse.
    Lines are pre-aggregated by group and customer before the dimension join, which reduces even a
    hot key such as a walk-in account to one row per group. Transactions are counted in a separate
    pass over few columns, since two distinct counts in one aggregate would triple the shuffled rows.
    """
    per_customer = lines.groupBy(*group_by, "customer_id").agg(
        F.count("*").alias("lines"),
        *[F.sum(name).alias(name) for name in amount_columns],
    )
    customer_lookup = customers.select("customer_id", F.lit(True).alias("is_known"))
    totals = (
        per_customer.join(customer_lookup, "customer_id", "left")
        .groupBy(*group_by)
        .agg(
            F.sum("lines").alias("lines"),
            (F.count("is_known") + F.max(F.isnull("is_known").cast("int"))).alias(
                "customers"
            ),
            *[money_sum(name).alias(name) for name in amount_columns],
        )
    )
    transactions = lines.groupBy(*group_by).agg(
        F.count_distinct("transaction_id").alias("transactions")
    )
    return merge_summaries(totals, transactions, on=group_by)


def aggregate_by_dimension(
    lines: DataFrame, dimension: DataFrame, join_key: str, group_by: Sequence[str]
) -> DataFrame:
    """Sum sales measures and count the `members` with sales, grouped by dimension attributes.

    Lines are pre-aggregated by the join key, so the join sees one row per key. Lines with no
    match in the dimension are dropped.
    """
    measure_columns = ("net_amount", "unit_price", "quantity_sold")
    per_member = lines.groupBy(join_key).agg(
        F.count("*").alias("lines"),
        *[F.sum(name).alias(name) for name in measure_columns],
    )
    return (
        per_member.join(dimension.select(join_key, *group_by), join_key)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("members"),
            F.sum("lines").alias("lines"),
            money_sum("net_amount").alias("net_amount"),
            money_sum("unit_price").alias("unit_price"),
            F.sum("quantity_sold").alias("quantity_sold"),
        )
    )
