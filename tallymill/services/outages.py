"""Detect service outages from consecutive failed calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ordering import order_rows

MIN_FAILURES = 5


def detect_outages(calls: DataFrame, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Return one row per streak of at least `min_failures` consecutive failed calls to a service.

    `recovered_at` is the time of the successful call that ended the outage, or null if ongoing.
    Streaks are grouped by the running count of preceding successes (gaps and islands), which is
    computed in parallel.
    """
    success = F.col("success")
    called_at = F.col("called_at")
    call_outcomes = calls.select("api_name", called_at, "call_id", success)
    ordered_calls = order_rows(
        call_outcomes, [called_at, "call_id"], within=["api_name"]
    )
    with_success_count = ordered_calls.running(
        successes=("sum", success.cast("long"))
    ).rows
    failure = F.when(~success, F.struct(called_at, "call_id"))
    return (
        with_success_count.groupBy(
            "api_name", (F.col("successes") - success.cast("long")).alias("run")
        )
        .agg(
            F.min(failure)["call_id"].alias("first_call_id"),
            F.min(failure)["called_at"].alias("started_at"),
            F.max(failure)["called_at"].alias("last_failure_at"),
            F.max(F.when(success, called_at)).alias("recovered_at"),
            F.count_if(~success).alias("failed_calls"),
        )
        .filter(F.col("failed_calls") >= max(1, min_failures))
        .drop("run")
    )
