"""Streaming jobs over a rolling window of each symbol's most recent ticks, in arrival order.

Batches must deliver each symbol's ticks in that order. An out-of-order batch raises
OutOfOrderError before writing anything, because it would invalidate results already emitted.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.functions.dates import period_number, period_start
from tallymill.functions.numbers import to_cents, percent
from tallymill.operators.keyed import first_per_key
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.plans.scratch import materialize
from tallymill.streaming.job import MicroBatchJob, BatchAggregator, keep_all
from tallymill.streaming.state import KeyedState, OutOfOrderError
from tallymill.streaming.ticks import is_large_move, ticks

WINDOW_TICKS = 10
MIN_TICKS = 5
VOLATILITY_THRESHOLD_PERCENT = 3
ALERT_COOLDOWNS = {
    "large_move": timedelta(minutes=1),
    "volatility": timedelta(minutes=5),
}
"""Each alert type fires at most once per symbol in a clock-aligned period of this length."""

_THROTTLE_KEYS = ["symbol", "alert_type"]


def with_rolling_price_stats(
    batch: DataFrame, batch_id: int, state: KeyedState
) -> DataFrame:
    """Return the batch's ticks with price statistics over each tick's trailing window.

    `state` stores each symbol's most recent ticks between batches. State for symbols absent
    from the batch is neither sorted nor rewritten.
    """

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - WINDOW_TICKS, Window.currentRow)
        return {
            "previous_price": F.lag("price").over(window),
            "window_size": F.count("*").over(frame),
            "total_cents": F.sum("cents").over(frame),
            "range_cents": F.max("cents").over(frame) - F.min("cents").over(frame),
        }

    new_ticks = ticks(batch).select(
        "message_id", "symbol", "received_at", "price", "change_percent"
    )
    all_ticks = materialize(new_ticks, "ticks").withColumn("is_new", F.lit(True))
    stored_ticks = state.read(batch_id, touched=all_ticks)
    if stored_ticks is not None:
        stored_ticks = materialize(stored_ticks, "remembered").withColumn(
            "is_new", F.lit(False)
        )
        all_ticks = all_ticks.unionByName(stored_ticks)
        _require_arrival_order(all_ticks)
    # Spark applies this top-N limit within each task before the shuffle.
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("message_id"))
    )
    latest_ticks = all_ticks.withColumn("age", recency_rank).filter(
        F.col("age") < WINDOW_TICKS
    )
    state.update(latest_ticks.select(*new_ticks.columns), batch_id)
    ordered = order_rows(
        all_ticks.withColumn("cents", to_cents("price")), ["message_id"], ["symbol"]
    )
    return (
        ordered.moving(WINDOW_TICKS - 1, build_rolling_stats)
        .rows.filter("is_new")
        .drop("is_new", POSITION)
    )


def _require_arrival_order(all_ticks: DataFrame) -> None:
    is_new = F.col("is_new")
    message_id = F.col("message_id")
    bounds = all_ticks.groupBy("symbol").agg(
        F.min(F.when(is_new, message_id)).alias("first_new"),
        F.max(F.when(~is_new, message_id)).alias("last_seen"),
    )
    if late := bounds.filter(F.col("first_new") <= F.col("last_seen")).first():
        raise OutOfOrderError(
            f"{late.symbol}: tick {late.first_new} came after {late.last_seen}"
        )


class MovingAverage(MicroBatchJob):
    """Emit the ten-tick moving average and price trend, starting at each symbol's fifth tick."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rolling_stats = with_rolling_price_stats(
            batch, batch_id, self.state("recent_ticks", ["symbol"])
        )
        is_rising = F.col("price") > F.col("previous_price")
        averages = rolling_stats.filter(F.col("window_size") >= MIN_TICKS).select(
            "message_id",
            "symbol",
            "price",
            F.col("window_size").cast("int"),
            (F.col("total_cents") / (F.col("window_size") * 100)).alias("moving_avg"),
            F.when(is_rising, "UP").otherwise("DOWN").alias("trend"),
        )
        self.table("averages").append(averages, batch_id)

    def result(self) -> DataFrame:
        return self.table("averages").read()

    def growing_tables(self) -> Mapping[str, BatchAggregator]:
        return {"averages": keep_all}


class RiskAlerts(MicroBatchJob):
    """Alert on a large single-tick move or a rolling price range above 3% of the rolling mean."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rolling_stats = with_rolling_price_stats(
            batch, batch_id, self.state("recent_ticks", ["symbol"])
        )
        alerts = first_per_key(
            _build_candidate_alerts(rolling_stats),
            [*_THROTTLE_KEYS, "period_start"],
            "message_id",
        )
        alerts = materialize(alerts, "alerts")
        throttle_state = self.state("last_alerts", _THROTTLE_KEYS)
        periods = alerts.select(
            *_THROTTLE_KEYS, F.col("period_start").alias("last_period")
        )
        last_alerts = throttle_state.read(batch_id, touched=alerts)
        if last_alerts is not None:
            periods = periods.unionByName(last_alerts)
            alerts = self._unsent(alerts, last_alerts, batch_id)
        last_periods = periods.groupBy(*_THROTTLE_KEYS).agg(
            F.max("last_period").alias("last_period")
        )
        throttle_state.update(last_periods, batch_id)
        self.table("alerts").append(alerts, batch_id)

    def _unsent(
        self, alerts: DataFrame, last_alerts: DataFrame, batch_id: int
    ) -> DataFrame:
        """Drop alerts already sent for their period. Scan the log only if a clock moved backward."""
        period = F.col("period_start")
        last_period = F.col("last_period")
        unsent = alerts.join(last_alerts, _THROTTLE_KEYS, "left").filter(
            ~period.eqNullSafe(last_period)
        )
        if not unsent.filter(period < last_period).isEmpty():
            sent = self.table("alerts").read_if_present(before=batch_id)
            unsent = unsent.join(sent, [*_THROTTLE_KEYS, "period_start"], "left_anti")
        return unsent.select(*alerts.columns)

    def result(self) -> DataFrame:
        alerts = self.table("alerts").read()
        return alerts.select(
            "message_id", "alert_type", "symbol", "received_at", "measure"
        )

    def growing_tables(self) -> Mapping[str, BatchAggregator]:
        return {"alerts": keep_all}


def _build_candidate_alerts(rolling_stats: DataFrame) -> DataFrame:
    """Return one row per tick and triggered alert type, before throttling."""
    size = F.col("window_size")
    total = F.col("total_cents")
    scaled_range = F.col("range_cents") * size
    is_volatile = (
        (size >= MIN_TICKS)
        & (total > 0)
        & (scaled_range * 100 > total * VOLATILITY_THRESHOLD_PERCENT)
    )
    measures = {
        "large_move": F.when(is_large_move(), F.col("change_percent").cast("double")),
        "volatility": F.when(is_volatile, percent(scaled_range, total)),
    }
    candidates = [
        record(
            alert_type=F.lit(alert_type),
            period_start=period_start(period_number("received_at", cooldown), cooldown),
            measure=measures[alert_type],
        )
        for alert_type, cooldown in ALERT_COOLDOWNS.items()
    ]
    alerts = rolling_stats.select(
        "message_id", "symbol", "received_at", F.inline(F.array(*candidates))
    )
    return alerts.filter(F.col("measure").isNotNull())
