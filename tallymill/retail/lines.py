"""Parse and enrich the order lines used by all retail reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import day_name
from tallymill.functions.numbers import or_zero
from tallymill.functions.parsing import parse_date

HEADER_ALIASES = {
    "region": "sales_region",
    "sales": "sales_amount",
    "discount": "discount_rate",
    "profit": "profit_amount",
}
"""Mapping from the short headers in order line exports to canonical column names."""


def with_dates(orders: DataFrame) -> DataFrame:
    """Parse the order and ship dates of raw order lines. Malformed dates become null."""
    return orders.withColumns(
        {name: parse_date(name) for name in ("order_date", "ship_date")}
    )


def enrich(orders: DataFrame) -> DataFrame:
    """Add margin, shipping time and calendar columns to raw order lines. No rows are dropped.

    `profit_margin` is a percentage of sales, stored as a decimal so that averages are exact. The
    margin and `days_to_ship` default to 0 when they cannot be computed.
    """
    margin = F.round(F.try_divide(F.col("profit_amount") * 100, "sales_amount"), 2)
    return with_dates(orders).withColumns(
        {
            "postal_code": F.coalesce("postal_code", F.lit("Unknown")),
            "profit_margin": or_zero(margin).cast("decimal(16,2)"),
            "days_to_ship": or_zero(F.datediff("ship_date", "order_date")),
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_quarter": F.quarter("order_date"),
            "day_of_week": day_name("order_date"),
        }
    )
