"""Tumbling and session window aggregations over event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import (
    duration,
    epoch_second,
    from_epoch_second,
    period_number,
    seconds_between,
    whole_seconds,
)
from tallymill.functions.numbers import money_sum, percent, ratio
from tallymill.streaming.job import MergeOnReadJob
from tallymill.streaming.ticks import PRICE_TYPE, ticks

WINDOW_LENGTH = timedelta(seconds=30)
SESSION_GAP = timedelta(seconds=15)


def _single_tick_totals() -> list[Column]:
    """Return the partial aggregate columns for a single tick."""
    price_cols = [
        F.col("price").alias(name) for name in ("price_total", "min_price", "max_price")
    ]
    return [
        F.lit(1).alias("updates"),
        F.col("change_percent").alias("change_total"),
        *price_cols,
    ]


def _window_aggregates() -> list[Column]:
    return [
        F.sum("updates").alias("updates"),
        money_sum("change_total").alias("change_total"),
        money_sum("price_total").alias("price_total"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def _compute_window_metrics(totals: DataFrame) -> DataFrame:
    return totals.select(
        "symbol",
        "window_start",
        "window_end",
        "updates",
        ratio("price_total", "updates").alias("avg_price"),
        (F.col("max_price") - F.col("min_price")).cast(PRICE_TYPE).alias("volatility"),
        ratio("change_total", "updates").alias("avg_change_percent"),
    )


class TumblingWindows(MergeOnReadJob):
    """Aggregate prices per symbol in tumbling windows; `volatility` is the price range.

    Late ticks are never dropped, so any window may still be updated.
    """

    table_name = "windows"

    def __init__(
        self, spark: SparkSession, folder: str, length: timedelta = WINDOW_LENGTH
    ) -> None:
        super().__init__(spark, folder)
        self.length = length

    def summarise(self, batch: DataFrame) -> DataFrame:
        window = F.window("event_time", f"{whole_seconds(self.length)} seconds")
        tick_summaries = ticks(batch).select(
            "symbol", window.alias("window"), *_single_tick_totals()
        )
        bounds = {
            f"window_{bound}": F.col("window")[bound] for bound in ("start", "end")
        }
        return self.merge(tick_summaries.withColumns(bounds))

    def merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("symbol", "window_start", "window_end").agg(
            *_window_aggregates()
        )

    def present(self, summaries: DataFrame) -> DataFrame:
        return _compute_window_metrics(summaries)


def aggregate_windows_with_watermark(
    messages: DataFrame, watermark_delay: timedelta, length: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Compute tumbling windows as an append-only stream, for consumers that cannot handle updates.

    Each window is emitted once, when event time has advanced `watermark_delay` past its end.
    Ticks that arrive later are dropped so that emitted results stay final.
    """
    # Watermarks require a timezone-aware timestamp. Second precision is enough to assign windows.
    event_timestamp = F.timestamp_seconds(epoch_second("event_time")).alias("instant")
    totals = (
        ticks(messages)
        .select("symbol", event_timestamp, *_single_tick_totals())
        .withWatermark("instant", f"{whole_seconds(watermark_delay)} seconds")
        .groupBy("symbol", F.window("instant", f"{whole_seconds(length)} seconds"))
        .agg(*_window_aggregates())
    )
    bounds = {
        f"window_{bound}": from_epoch_second(F.unix_seconds(F.col("window")[bound]))
        for bound in ("start", "end")
    }
    return _compute_window_metrics(totals.withColumns(bounds))


class PriceSessions(MergeOnReadJob):
    """Sessionize each symbol's ticks, ending a session when inactivity exceeds `gap`.

    The result includes open sessions, and a late tick may merge two sessions.
    """

    table_name = "sessions"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap

    def summarise(self, batch: DataFrame) -> DataFrame:
        tick = F.struct("event_time", "message_id", "price")
        tick_summaries = ticks(batch).select(
            "symbol",
            tick.alias("first"),
            tick.alias("last"),
            F.lit(1).alias("updates"),
            F.col("price").alias("min_price"),
            F.col("price").alias("max_price"),
        )
        return self.merge(tick_summaries)

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge partial sessions that overlap or are at most `gap` apart.

        Partial sessions that start in the same gap-sized time bucket always belong together, so
        they are pre-aggregated. Each symbol's window partition then has one row per bucket,
        regardless of volume. Spark's `session_window` would sort all its ticks in one task.
        """
        agg_exprs = [
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("updates").alias("updates"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        ]
        symbol_window = Window.partitionBy("symbol").orderBy("slot")
        preceding_frame = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        idle_time = F.col("first.event_time") - F.max("last.event_time").over(
            preceding_frame
        )
        return (
            summaries.groupBy(
                "symbol", period_number("first.event_time", self.gap).alias("slot")
            )
            .agg(*agg_exprs)
            .withColumn(
                "starts", F.when(idle_time <= duration(self.gap), 0).otherwise(1)
            )
            .withColumn("session", F.sum("starts").over(symbol_window))
            .groupBy("symbol", "session")
            .agg(*agg_exprs)
            .drop("session")
        )

    def present(self, summaries: DataFrame) -> DataFrame:
        start = F.col("first.event_time")
        end = F.col("last.event_time")
        open_price = F.col("first.price")
        close_price = F.col("last.price")
        return summaries.select(
            "symbol",
            start.alias("session_start"),
            end.alias("session_end"),
            seconds_between(start, end).cast("double").alias("duration_seconds"),
            "updates",
            "min_price",
            "max_price",
            percent(close_price - open_price, open_price).alias("change_percent"),
        )
