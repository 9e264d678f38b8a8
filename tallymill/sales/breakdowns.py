"""Sales by product, customer, store, payment method and promotion.

`lines` come from `warehouse.facts.parse_sales_lines` or `Warehouse.lines`; `customers`, `products`
and `stores` are dimensions with one row per id. An "average transaction value" is a mean per line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.labels import first_match, label_by_upper_bound
from tallymill.functions.numbers import (
    money_mean,
    money_sum,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize
from tallymill.sales.totals import aggregate_by_dimension, aggregate_sales, with_buyer
from tallymill.warehouse.facts import filter_to_calendar

PRODUCT_ATTRIBUTES = ("product_name", "category_l1", "brand")
STORE_CATEGORIES = {"Top Performer": 3, "Above Average": 7}
"""Inclusive upper bound on revenue rank for each performance category."""

PRODUCT_CLASSES = {"A": 80, "B": 95}
"""Cumulative revenue threshold for each ABC class, as a percentage of total revenue."""


def by_product(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate units, revenue and distinct customers by product name, category and brand.

    Lines are pre-aggregated by product and customer before any join. Products with identical
    attributes are grouped by a hash of those attributes, which are joined back at the end.
    """
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    hashed_products = products.withColumn(
        "article", F.unhex(F.md5(F.to_json(attributes)))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("quantity_sold", "net_amount")]
    purchases = materialize(
        lines.groupBy("product_id", "customer_id").agg(*sum_exprs), "purchases"
    )
    sales = skew_join(
        purchases,
        hashed_products.select("product_id", "article"),
        ["product_id"],
        "inner",
    )
    totals = (
        with_buyer(sales, customers, keys_from=purchases)
        .groupBy("article", "buyer")
        .agg(*sum_exprs)
        .groupBy("article")
        .agg(
            F.sum("quantity_sold").alias("total_quantity"),
            money_sum("net_amount").alias("total_revenue"),
            F.count("*").alias("unique_customers"),
        )
    )
    attribute_lookup = hashed_products.select("article", *PRODUCT_ATTRIBUTES).distinct()
    return attribute_lookup.join(totals, "article").drop("article")


def by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate products sold, revenue, units and mean price per line by top-level category."""
    return aggregate_by_dimension(
        lines, products, "product_id", ["category_l1"]
    ).select(
        "category_l1",
        F.col("members").alias("product_count"),
        F.col("net_amount").alias("category_revenue"),
        F.col("quantity_sold").alias("category_quantity"),
        ratio("unit_price", "lines").alias("avg_selling_price"),
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Return the rank, cumulative share and ABC class of each product with positive revenue.

    The top products that together first reach 80% of that revenue are class A, those up to 95%
    are B, and the rest are C. Ties are broken by ascending `product_id`.
    """
    revenue = F.col("revenue")
    running_total = F.col("so_far")
    grouped = lines.dropna(subset="product_id").groupBy("product_id")
    product_revenue = grouped.agg(money_sum("net_amount").alias("revenue")).filter(
        revenue > 0
    )
    ranked = order_rows(product_revenue, [revenue.desc(), "product_id"])
    total = ranked.rows.agg(F.sum(revenue)).scalar()
    class_conditions = {
        name: (running_total - revenue) * 100 < total * pct
        for name, pct in PRODUCT_CLASSES.items()
    }
    return ranked.running(so_far=("sum", revenue)).rows.select(
        "product_id",
        revenue,
        F.col(POSITION).alias("revenue_rank"),
        ratio(running_total, total).alias("cumulative_share"),
        first_match(class_conditions, "C").alias("product_class"),
    )


def by_customer_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate purchasing customers, spend and units by customer segment."""
    return aggregate_by_dimension(
        lines, customers, "customer_id", ["customer_segment"]
    ).select(
        "customer_segment",
        F.col("members").alias("customer_count"),
        F.col("net_amount").alias("total_spent"),
        ratio("net_amount", "lines").alias("avg_transaction_value"),
        F.col("quantity_sold").alias("total_items_purchased"),
    )


def by_customer_city(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate purchasing customers, revenue and mean line value by state and city."""
    return aggregate_by_dimension(
        lines, customers, "customer_id", ["state", "city"]
    ).select(
        "state",
        "city",
        F.col("members").alias("customer_count"),
        F.col("net_amount").alias("total_revenue"),
        ratio("net_amount", "lines").alias("avg_customer_value"),
    )


def by_payment_method(lines: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue and discounts by method; split payments count under each."""
    return (
        lines.filter(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(
            F.count_distinct("transaction_id").alias("transaction_count"),
            money_sum("net_amount").alias("total_amount"),
            money_mean("net_amount").alias("avg_transaction_value"),
            money_sum("discount_amount").alias("total_discounts"),
        )
    )


def by_store(lines: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each store's location, sales, transactions, customers and sales per square foot."""
    return (
        aggregate_sales(lines, customers, ["store_id"])
        .join(stores, "store_id")
        .select(
            "store_id",
            "store_name",
            "city",
            "state",
            F.col("net_amount").alias("total_sales"),
            F.col("transactions").alias("total_transactions"),
            F.col("customers").alias("unique_customers"),
            ratio("net_amount", "lines").alias("avg_transaction_value"),
            ratio("net_amount", F.col("store_size_sqft").cast("long")).alias(
                "sales_per_sqft"
            ),
        )
    )


def store_ranking(
    lines: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank stores by revenue, revenue per square foot and mean line value.

    Ranks use the unrounded metrics, and ties share a rank. The window is unpartitioned, but holds
    only one row per physical store. Lines are read once, filtered to the calendar's date range
    and pre-aggregated by basket.
    """
    baskets = (
        filter_to_calendar(lines)
        .groupBy("store_id", "sale_date", "transaction_id", "customer_id")
        .agg(F.count("*").alias("lines"), F.sum("net_amount").alias("net_amount"))
    )
    store_metrics = (
        with_buyer(baskets, customers, keys_from=lines)
        .groupBy("store_id")
        .agg(
            F.sum("lines").alias("lines"),
            money_sum("net_amount").alias("net_amount"),
            F.count_distinct("transaction_id").alias("transactions"),
            (F.count_distinct("buyer") + F.max(F.isnull("buyer").cast("int"))).alias(
                "customers"
            ),
            F.count_distinct("sale_date").alias("days"),
        )
        .join(stores, "store_id")
    )
    revenue = F.col("net_amount")
    sqft = F.col("store_size_sqft").cast("long")

    def rank_by(metric: Column) -> Column:
        return F.rank().over(Window.orderBy(metric.desc_nulls_last()))

    ranked = store_metrics.select(
        "store_id",
        "store_name",
        revenue.alias("total_revenue"),
        F.col("transactions").alias("total_transactions"),
        F.col("customers").alias("unique_customers"),
        rounded_ratio(revenue, "lines").cast("double").alias("avg_transaction_value"),
        rounded_ratio(revenue, sqft).cast("double").alias("revenue_per_sqft"),
        rounded_ratio("customers", "days", places=1)
        .cast("double")
        .alias("customers_per_day"),
        rounded_ratio(revenue, "days").cast("double").alias("revenue_per_day"),
        rank_by(revenue).alias("revenue_rank"),
        rank_by(ratio(revenue, sqft)).alias("efficiency_rank"),
        rank_by(ratio(revenue, "lines")).alias("aov_rank"),
    )
    category = label_by_upper_bound(
        "revenue_rank", STORE_CATEGORIES, "Needs Improvement"
    )
    return ranked.withColumn("performance_category", category)


def promotion_effects(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each promotion code's discount cost, revenue and lift over lines without a code."""
    normalized = lines.withColumn(
        "promotion_code", F.nullif("promotion_code", F.lit(""))
    )
    amount_columns = ("net_amount", "gross_amount", "discount_amount")
    totals = materialize(
        aggregate_sales(normalized, customers, ["promotion_code"], amount_columns),
        "promotions",
    )
    baseline = totals.filter(F.isnull("promotion_code")).select(
        F.struct("net_amount", "lines")
    )
    net = F.col("net_amount")
    count = F.col("lines")
    discount = F.col("discount_amount")
    baseline_net = F.col("plain.net_amount")
    baseline_count = F.col("plain.lines")
    metrics = {
        "avg_discount": rounded_ratio(discount, count),
        "avg_value": rounded_ratio(net, count),
        "baseline_avg_value": rounded_ratio(baseline_net, baseline_count),
        "discount_rate_percent": rounded_percent(discount, "gross_amount"),
        # Use a common denominator for both means so that only the final result is rounded.
        "lift_percent": rounded_percent(
            net * baseline_count - baseline_net * count, baseline_net * count
        ),
        "revenue_per_discount": rounded_ratio(net, discount),
    }
    return (
        totals.filter(F.col("promotion_code").isNotNull())
        .withColumn("plain", baseline.scalar())
        .select(
            "promotion_code",
            "transactions",
            F.col("customers").alias("unique_customers"),
            discount.alias("total_discount"),
            net.alias("net_revenue"),
            *[metric.cast("double").alias(name) for name, metric in metrics.items()],
        )
    )
