"""Approximate distinct customer counts over any period, from compact daily sketches.

Daily distinct counts are not additive, but HyperLogLog sketches can be merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.warehouse.facts import filter_to_calendar

SKETCH_BITS = 14
"""2^14 registers give a standard error of about 0.8%, in 16 KB per day."""


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Return one row per day with its line count and an HLL sketch of non-null customer ids."""
    # The sketch ignores empty strings, which are valid ids here, so add a prefix.
    prefixed_id = F.concat(F.lit("#"), "customer_id")
    return (
        filter_to_calendar(lines)
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(prefixed_id, SKETCH_BITS).alias("customers"),
        )
    )


def customers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up line counts and estimated distinct customers by day, month, year and all time."""
    sale_date = F.col("sale_date")
    period_starts = {
        "day": sale_date,
        "month": F.trunc(sale_date, "month"),
        "year": F.trunc(sale_date, "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        record(grain=F.lit(grain), period_start=start)
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "line_count", "customers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )
