"""Fare and tip metrics. `trips` is the cleaned trip data; `raw_trips` is the unfiltered input."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.labels import map_code_to_name
from tallymill.functions.numbers import finite_or_null, or_zero
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.taxi.trips import PAYMENT_METHODS

_TIPPING_METHODS = {code: name for code, name in PAYMENT_METHODS.items() if code <= 4}


def compute_rolling_fare_stats(trips: DataFrame, preceding: int = 100) -> DataFrame:
    """Compute each trip's row number, rolling average fare and fare rank within its pickup hour.

    Trips are numbered by pickup time and then by amount, across all days. With only 24 partition
    keys, regular windows would use at most 24 tasks, so both orderings use parallel sorts.
    """

    def rolling_avg(window: WindowSpec) -> dict[str, Column]:
        # Spark recomputes a sliding frame for every row, but sums an expanding frame incrementally.
        def cumulative_sum(frame_end: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return or_zero(F.sum("total_amount").over(frame))

        rolling_sum = cumulative_sum(Window.currentRow) - cumulative_sum(-preceding - 1)
        return {
            "running_avg_fare": rolling_sum / F.least("trip_no", F.lit(preceding + 1))
        }

    partition_cols = ["pickup_hour"]
    order_cols = ["pickup_datetime", "total_amount"]
    output_cols = [*partition_cols, "trip_no", *order_cols, "running_avg_fare"]
    by_time = order_rows(
        trips.select(*partition_cols, *order_cols), order_cols, partition_cols
    ).numbered("trip_no")
    hour_offset = (F.col(POSITION) - F.col("trip_no")).alias("earlier_hours")
    rolling_df = by_time.moving(preceding, rolling_avg).rows.select(
        *output_cols, hour_offset
    )
    by_fare = order_rows(
        rolling_df, [F.desc("total_amount"), "trip_no"], partition_cols
    )
    rank = F.col(POSITION) - F.col("earlier_hours")
    return by_fare.rows.select(*output_cols, rank.alias("trip_rank_in_hour"))


def aggregate_tips_by_payment_type(raw_trips: DataFrame) -> DataFrame:
    """Compute the average tip-to-fare ratio per payment type, excluding ratios outside [0, 1].

    The ratio defaults to 0 for trips without a positive fare.
    """
    fare = finite_or_null("fare_amount")
    tip_ratio = F.when(fare > 0, finite_or_null("tip_amount") / fare).otherwise(0.0)
    return (
        raw_trips.withColumn("tip_ratio", tip_ratio)
        .filter(F.col("tip_ratio").between(0, 1))
        .groupBy("payment_type")
        .agg(
            map_code_to_name("payment_type", _TIPPING_METHODS, "Unknown").alias(
                "payment_name"
            ),
            F.count("*").alias("sample_size"),
            F.avg("tip_ratio").alias("avg_tip_ratio"),
            F.avg(finite_or_null("total_amount")).alias("avg_total_fare"),
        )
    )
