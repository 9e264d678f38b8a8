"""Streaming jobs that monitor topic throughput and message latency."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.dates import epoch_second, from_epoch_second, seconds_between
from tallymill.functions.labels import first_match
from tallymill.functions.numbers import floor_div, or_zero
from tallymill.operators.ordering import POSITION, order_rows, with_rolling_window
from tallymill.plans.runlog import Metrics
from tallymill.plans.scratch import materialize
from tallymill.streaming.job import (
    MicroBatchJob,
    BatchAggregator,
    MergeOnReadJob,
    keep_all,
)
from tallymill.streaming.state import OutOfOrderError
from tallymill.streaming.ticks import ticks

RATE_WINDOW_SECONDS = 60
STABILITY_WINDOW_SECONDS = 10
MAX_STABLE_SPREAD = 10

REPORT_INTERVAL_TICKS = 10
REPORTS_PER_WINDOW = 10
LATENCY_THRESHOLDS = {"high": 1000, "moderate": 100}
"""Per-class thresholds in ms that the maximum latency since the last report must exceed."""


class Throughput(MergeOnReadJob):
    """Count messages and bytes per second of arrival time, including malformed messages.

    Rolling metrics use time-based windows, in which seconds without messages count as 0.
    """

    table_name = "seconds"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        per_message_df = batch_df.select(
            epoch_second("received_at").alias("second"),
            F.lit(1).alias("messages"),
            or_zero(F.octet_length("payload")).alias("bytes"),
        )
        return self.merge(per_message_df)

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df.groupBy("second").agg(*_throughput_aggregates())

    def present(self, aggregates_df: DataFrame) -> DataFrame:
        def build_rolling_metrics(window: WindowSpec) -> dict[str, Column]:
            rate_window = window.rangeBetween(
                1 - RATE_WINDOW_SECONDS, Window.currentRow
            )
            stability_window = window.rangeBetween(
                1 - STABILITY_WINDOW_SECONDS, Window.currentRow
            )
            has_no_gaps = (
                F.count("*").over(stability_window) == STABILITY_WINDOW_SECONDS
            )
            min_rate = F.when(
                has_no_gaps, F.min("messages").over(stability_window)
            ).otherwise(0)
            return {
                "avg_rate": F.sum("messages").over(rate_window) / RATE_WINDOW_SECONDS,
                "peak_rate": F.max("messages").over(rate_window),
                "unstable": F.max("messages").over(stability_window) - min_rate
                > MAX_STABLE_SPREAD,
            }

        rates_df = with_rolling_window(
            aggregates_df, "second", RATE_WINDOW_SECONDS - 1, build_rolling_metrics
        )
        return rates_df.select(
            from_epoch_second("second").alias("second_start"), "*"
        ).drop("second")

    def figures(self) -> Metrics:
        """Return the total message and byte counts since the job first started."""
        totals = (
            self.table(self.table_name).read().agg(*_throughput_aggregates()).first()
        )
        return {
            "total_messages": totals.messages or 0,
            "total_bytes": totals.bytes or 0,
        }


def _throughput_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("messages", "bytes")]


class Latency(MicroBatchJob):
    """Report event-to-arrival latency over the last 100 ticks, once every 10 ticks.

    All symbols share one sequence in arrival order; an out-of-order batch raises OutOfOrderError
    before it writes anything. The 95th percentile is not interpolated.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latency_ms = (seconds_between("event_time", "received_at") * 1000).cast(
            "double"
        )
        latency_df = materialize(
            ticks(batch_df).select("message_id", latency_ms.alias("delay")), "delays"
        )
        ordered = order_rows(latency_df, ["message_id"])

        state = self.state("recent_ticks")
        state_df = state.read(batch_id)
        previous_count = (
            0 if state_df is None else _count_previous_ticks(latency_df, state_df)
        )
        numbered_df = ordered.rows.withColumn(
            POSITION, F.col(POSITION) + previous_count
        )
        if state_df is not None:
            numbered_df = numbered_df.unionByName(state_df)
        eviction_cutoff = (
            previous_count + ordered.count - REPORT_INTERVAL_TICKS * REPORTS_PER_WINDOW
        )
        state.update(numbered_df.filter(F.col(POSITION) > eviction_cutoff), batch_id)
        self.table("reports").append(
            _build_latency_reports(
                numbered_df, previous_count // REPORT_INTERVAL_TICKS
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table("reports").read()

    def growing_tables(self) -> Mapping[str, BatchAggregator]:
        return {"reports": keep_all}


def _count_previous_ticks(incoming_df: DataFrame, state_df: DataFrame) -> int:
    """Return the tick count of earlier batches, raising if an incoming tick is out of order."""
    previous_count, last_message_id = state_df.agg(
        or_zero(F.max(POSITION)), F.max("message_id")
    ).first()
    if previous_count and (
        late_tick := incoming_df.filter(F.col("message_id") <= last_message_id).first()
    ):
        raise OutOfOrderError(
            f"tick {late_tick.message_id} came after {last_message_id}"
        )
    return previous_count


def _build_latency_reports(numbered_df: DataFrame, emitted_count: int) -> DataFrame:
    """Build the reports not yet emitted, grouping ticks into one bucket per report."""

    def collect_latencies(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - REPORTS_PER_WINDOW, Window.currentRow)
        return {"delays": F.sort_array(F.flatten(F.collect_list("pack").over(frame)))}

    buckets_df = numbered_df.groupBy(
        floor_div(F.col(POSITION) - 1, REPORT_INTERVAL_TICKS).alias("report")
    ).agg(
        F.max("message_id").alias("message_id"), F.collect_list("delay").alias("pack")
    )
    sample_count = F.size("delays")
    bucket_max_latency = F.array_max("pack")
    total_latency = F.aggregate(
        "delays", F.lit(0.0), lambda acc, latency: acc + latency
    )
    class_conditions = {
        name: bucket_max_latency > threshold
        for name, threshold in LATENCY_THRESHOLDS.items()
    }
    return (
        with_rolling_window(
            buckets_df, "report", REPORTS_PER_WINDOW - 1, collect_latencies
        )
        .filter(
            (F.col("report") >= emitted_count)
            & (F.size("pack") == REPORT_INTERVAL_TICKS)
        )
        .select(
            "message_id",
            sample_count.alias("samples"),
            (total_latency / sample_count).alias("avg_latency_ms"),
            F.get("delays", floor_div(sample_count * 95, 100).cast("int")).alias(
                "p95_latency_ms"
            ),
            F.array_max("delays").alias("max_latency_ms"),
            first_match(class_conditions, "low").alias("latency_class"),
        )
    )
