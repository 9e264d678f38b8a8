"""Monitor the API call log for services with high error rates or slow responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.functions.dates import period_number
from tallymill.functions.numbers import finite_or_null
from tallymill.operators.keyed import last_per_key
from tallymill.operators.recent import with_rolling_sums
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize
from tallymill.services.health import SLOW_SECONDS
from tallymill.services.response_quality import ALERT_WINDOW, MIN_ALERT_CALLS
from tallymill.streaming.job import MicroBatchJob, BatchAggregator, keep_all

MAX_ERROR_RATE = 0.1


class ServiceAlerts(MicroBatchJob):
    """Append each call to `metrics_log` and evaluate alerts over its service's last ten minutes.

    Late-arriving calls are ordered by event time, so they can raise or retract alerts for calls
    already evaluated. Each batch re-evaluates the affected time ranges and appends the results
    to `alerts`, where a call's latest evaluation supersedes earlier ones.
    """

    def process(self, batch: DataFrame, batch_id: int) -> None:
        metrics_log = self.table("metrics_log")
        metrics = batch.drop("body").withColumn(
            "slot", period_number("called_at", ALERT_WINDOW)
        )
        new_calls = metrics_log.append(metrics, batch_id)
        calls = new_calls.withColumns(
            {"is_new": F.lit(True), "is_affected": F.lit(True)}
        )
        history = metrics_log.read_if_present(before=batch_id)
        if history is not None:
            calls = calls.unionByName(
                _get_calls_in_adjacent_buckets(history, new_calls).withColumn(
                    "is_new", F.lit(False)
                )
            )
        evaluations = (
            _evaluate_alert_rules(calls)
            .filter(F.col("is_affected") & (F.col("is_raised") | ~F.col("is_new")))
            .drop("is_affected", "is_new")
        )
        self.table("alerts").append(
            evaluations.withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        """Return the active alerts, one row per call and alert type."""
        table = self.table("alerts")
        evaluations = table.read()
        if len(table.folders()) > 1:
            evaluations = _get_active_alerts(evaluations)
        return evaluations.filter("is_raised").drop("is_raised", "batch_id")

    def growing_tables(self) -> Mapping[str, BatchAggregator]:
        return {"metrics_log": keep_all, "alerts": _get_active_alerts}


def _get_active_alerts(verdicts: DataFrame) -> DataFrame:
    return last_per_key(verdicts, ["call_id", "alert_type"], "batch_id").filter(
        "is_raised"
    )


def _get_calls_in_adjacent_buckets(
    history: DataFrame, new_calls: DataFrame
) -> DataFrame:
    """Return previously logged calls in or adjacent to the new calls' window-sized time buckets.

    A new call affects its own bucket and the next. The preceding one is only needed for lookback.
    """
    offset = F.col("shift")
    buckets = (
        new_calls.select("api_name", "slot")
        .distinct()
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy("api_name", (F.col("slot") + offset).alias("slot"))
        .agg(F.bool_or(offset >= 0).alias("is_affected"))
    )
    buckets = materialize(buckets, "alert-slots")
    min_bucket = buckets.agg(F.min("slot")).first()[0]
    candidates = history.filter(F.col("slot") >= F.lit(min_bucket))
    return skew_join(candidates, buckets, ["api_name", "slot"], "inner")


def _evaluate_alert_rules(calls: DataFrame) -> DataFrame:
    """Return one row per call and alert type, with its `measure` and `is_raised` flag."""
    passthrough_cols = ("call_id", "api_name", "called_at", "is_new", "is_affected")
    seconds = finite_or_null("response_time").try_cast("decimal(18,9)")
    sum_exprs = {
        "window_calls": F.lit(1),
        "failures": (~F.col("success")).cast("int"),
        "timed_calls": F.col("seconds").isNotNull().cast("int"),
        "total_seconds": F.col("seconds"),
    }
    projected = calls.select(*passthrough_cols, "success", seconds.alias("seconds"))
    rolling_sums = with_rolling_sums(
        projected, ["api_name"], "called_at", "call_id", ALERT_WINDOW, sum_exprs
    )
    mean_seconds = F.try_divide(F.col("total_seconds").cast("double"), "timed_calls")
    rules = {
        "error_rate": (F.try_divide("failures", "window_calls"), MAX_ERROR_RATE),
        "slow_response": (mean_seconds, SLOW_SECONDS),
    }
    has_min_calls = F.col("window_calls") >= MIN_ALERT_CALLS
    evaluations = [
        record(
            alert_type=F.lit(alert_type),
            measure=measure,
            is_raised=has_min_calls & (measure > threshold),
        )
        for alert_type, (measure, threshold) in rules.items()
    ]
    return rolling_sums.select(
        *passthrough_cols, "window_calls", F.inline(F.array(*evaluations))
    ).select(
        "call_id",
        "alert_type",
        *passthrough_cols[1:],
        "window_calls",
        "measure",
        "is_raised"
    )
