"""Detect anomalies in sales lines and daily totals.

Both kinds of anomaly report an `observed` and an `expected` value. Baselines use modes and
medians because they are robust to outliers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.functions.numbers import or_zero
from tallymill.operators.reshape import union_by_name, with_columns_evaluated_once
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize
from tallymill.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from tallymill.warehouse.facts import filter_to_calendar

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Sensitivity:
    """Anomaly detection thresholds and the history required to apply them."""

    price_factor: float = 3.0
    quantity_factor: float = 12.0
    least_product_lines: int = 10
    day_deviations: float = 4.0
    compared_weeks: int = 12
    least_weeks: int = 6
    least_relative_spread: float = 0.1


DEFAULT_SENSITIVITY = Sensitivity()


def detect_anomalies(
    lines: DataFrame,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return all anomalies, with `scope` 'line' or 'day'. A line or day gets one row per reason."""
    return union_by_name(
        [
            detect_line_anomalies(lines, sensitivity),
            detect_daily_anomalies(lines, sensitivity, calendar),
        ]
    )


def detect_line_anomalies(
    lines: DataFrame,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Flag lines with an outlier price or quantity, or a discount above the gross amount.

    A product's baseline is its most frequent (price, quantity) pair, computed from `trusted` if
    provided and from `lines` otherwise. Lines without a positive gross amount are skipped because
    their values are zero or unparseable.
    """
    price = F.col("unit_price")
    quantity = F.col("quantity_sold")
    mode_sort_key = F.struct((-F.col("count")).alias("rarity"), quantity, price)
    baselines = (
        (lines if trusted is None else trusted)
        .groupBy("product_id", price, quantity)
        .count()
        .groupBy("product_id")
        .agg(
            F.min(F.when(price > 0, mode_sort_key)).alias("usual"),
            F.sum("count").alias("n"),
        )
        .filter(F.col("n") >= sensitivity.least_product_lines)
        .select(
            "product_id",
            F.col("usual.unit_price").cast("double"),
            "usual.quantity_sold",
        )
        .toDF("product_id", "usual_price", "usual_quantity")
    )
    measures = {
        "price": price.cast("double"),
        "quantity": quantity.cast("double"),
        "discount": F.col("discount_amount").cast("double"),
        "gross": F.col("gross_amount").cast("double"),
    }
    valid_lines = with_columns_evaluated_once(lines, measures).filter(
        F.col("gross") > 0
    )
    with_baseline = skew_join(
        valid_lines, materialize(baselines, "habits"), ["product_id"], keys_from=lines
    )

    def build_flag(
        reason: str, observed: str, expected: str, predicate: Callable[[Column], Column]
    ) -> Column:
        anomaly = record(reason=F.lit(reason), observed=observed, expected=expected)
        return F.when(predicate(F.try_divide(observed, expected)), anomaly)

    price_factor = sensitivity.price_factor
    quantity_factor = sensitivity.quantity_factor
    flags = F.array(
        build_flag(
            "price_high", "price", "usual_price", lambda ratio: ratio >= price_factor
        ),
        build_flag(
            "price_low", "price", "usual_price", lambda ratio: ratio <= 1 / price_factor
        ),
        build_flag(
            "quantity_high",
            "quantity",
            "usual_quantity",
            lambda ratio: ratio >= quantity_factor,
        ),
        build_flag(
            "discount_above_gross", "discount", "gross", lambda ratio: ratio > 1
        ),
    )
    id_columns = ("sale_date", "transaction_id", "product_id", "store_id")
    flagged = with_baseline.select(
        F.lit("line").alias("scope"), *id_columns, F.inline(flags)
    )
    return flagged.filter(F.col("reason").isNotNull())


def detect_daily_anomalies(
    lines: DataFrame,
    sensitivity: Sensitivity = DEFAULT_SENSITIVITY,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Flag outliers in daily revenue, line count or discounts against prior weeks' same weekday.

    Days with no sales between the first and last trading day are zero-filled. Holidays are
    excluded from both detection and baselines. The windows hold only one row per calendar day.
    """
    sale_date = F.col("sale_date")
    measures = {
        "revenue": F.sum("net_amount"),
        "lines": F.count("*"),
        "discounts": F.sum("discount_amount"),
    }
    daily_totals = (
        filter_to_calendar(lines)
        .groupBy(sale_date.alias("trading_day"))
        .agg(*[total.cast("double").alias(name) for name, total in measures.items()])
    )
    next_trading_day = F.lead("trading_day").over(Window.orderBy("trading_day"))
    daily_measures = (
        daily_totals.withColumn(
            "until", F.coalesce(F.date_sub(next_trading_day, 1), "trading_day")
        )
        .withColumn("sale_date", F.explode(F.sequence("trading_day", "until")))
        .filter(calendar.holiday_name(sale_date).isNull())
        .unpivot(["trading_day", "sale_date"], list(measures), "measure", "total")
        .withColumn(
            "observed",
            or_zero(F.when(sale_date == F.col("trading_day"), F.col("total"))),
        )
    )
    lookback_window = Window.partitionBy("measure", F.weekday(sale_date)).orderBy(
        sale_date
    )
    lookback_window = lookback_window.rowsBetween(-sensitivity.compared_weeks, -1)
    with_baseline = daily_measures.withColumns(
        {
            "weeks": F.count("*").over(lookback_window),
            "quartiles": F.percentile("observed", [0.25, 0.5, 0.75]).over(
                lookback_window
            ),
        }
    )
    q1, median, q3 = (F.get("quartiles", i) for i in range(3))
    min_stddev = F.abs(median) * sensitivity.least_relative_spread
    robust_stddev = F.greatest((q3 - q1) / _NORMAL_IQR, min_stddev)
    z_score = F.try_divide(F.col("observed") - median, robust_stddev)
    has_enough_history = F.col("weeks") >= sensitivity.least_weeks
    direction = F.when(z_score > 0, "high").otherwise("low")
    return with_baseline.filter(
        has_enough_history & (F.abs(z_score) >= sensitivity.day_deviations)
    ).select(
        F.lit("day").alias("scope"),
        sale_date,
        F.concat_ws("_", "measure", direction).alias("reason"),
        "observed",
        median.alias("expected"),
    )
