"""Rolling sums over trailing time windows, for event data with bursts and hot keys."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import duration
from tallymill.operators.ordering import order_rows


def with_rolling_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    tiebreaker_col: str,
    lookback: timedelta,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add per-group rolling sums over each row and preceding rows less than `lookback` older.

    Rows are ordered by `time_col`, then `tiebreaker_col`. Each row emits a delta at its event time
    and the negated delta `lookback` later, so one cumulative sum covers every window. The cost is
    independent of the number of rows per window. Values must be integers or decimals so that the
    deltas cancel exactly. Nulls are treated as 0.
    """
    sign = F.col("_sign")
    is_event = sign > 0
    deltas_df = df.withColumn("_sign", F.explode(F.lit([1, -1]))).select(
        *group_cols,
        F.when(is_event, F.col(time_col))
        .otherwise(F.col(time_col) + duration(lookback))
        .alias("_at"),
        sign,
        F.col(tiebreaker_col).alias("_tie_break"),
        F.when(is_event, F.struct(*df.columns)).alias("_row"),
        *[
            F.when(is_event, value).otherwise(-value).alias(name)
            for name, value in values.items()
        ],
    )
    ordered = order_rows(
        deltas_df.fillna(0, list(values)), ["_at", "_sign", "_tie_break"], group_cols
    )
    totals = ordered.running(**{name: ("sum", name) for name in values})
    return totals.rows.filter(is_event).select("_row.*", *values)
