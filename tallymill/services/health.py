"""Compute service health and grades from the call log, and maintain a health check history."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import (
    duration,
    timestamp_ntz_lit,
    period_number,
    period_start,
)
from tallymill.functions.labels import first_match
from tallymill.functions.numbers import finite_or_null, or_zero
from tallymill.plans.together import run_concurrently
from tallymill.sources.stored import StoredTable

HEALTHY = "healthy"
DEGRADED = "degraded"
UNHEALTHY = "unhealthy"
UNKNOWN = "unknown"
SLOW_SECONDS = 5
CHECK_PERIOD = timedelta(hours=1)
RETENTION = timedelta(days=30)


def latest_call_time(calls: DataFrame) -> datetime | None:
    """Return the latest call timestamp, used as the as-of time for a historical log."""
    return calls.agg(F.max("called_at")).first()[0]


def _health_status() -> Column:
    success_rate = F.col("success_rate")
    avg_latency = F.col("avg_response_time")
    rules = {
        UNHEALTHY: success_rate < 0.9,
        DEGRADED: (avg_latency > SLOW_SECONDS) | (success_rate < 0.95),
    }
    return first_match(rules, HEALTHY)


def current_health(calls: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return health metrics for the hour ending at `as_of`, with a row for every logged service.

    `grade` requires both low latency and a high success rate for top grades, while the more
    lenient `report_grade` starts at A and only downgrades. `overall_health` is computed with a
    window over all services and is the same on every row.
    """
    called_at = F.col("called_at")
    success = F.col("success")
    is_recent = (called_at > timestamp_ntz_lit(as_of) - duration(CHECK_PERIOD)) & (
        called_at <= timestamp_ntz_lit(as_of)
    )
    metrics = calls.groupBy("api_name").agg(
        F.count_if(is_recent).alias("calls"),
        F.count_if(is_recent & ~success).alias("error_count"),
        or_zero(F.avg(F.when(is_recent, success.cast("int")))).alias("success_rate"),
        or_zero(F.avg(F.when(is_recent, finite_or_null("response_time")))).alias(
            "avg_response_time"
        ),
        F.max(F.when(is_recent & success, called_at)).alias("last_success"),
    )
    success_rate = F.col("success_rate")
    avg_latency = F.col("avg_response_time")
    grade_rules = {
        "A": (success_rate >= 0.98) & (avg_latency < 2),
        "B": (success_rate >= 0.95) & (avg_latency < 3),
        "C": success_rate >= 0.9,
    }
    label_columns = {
        "status": F.when(F.col("calls") == 0, UNKNOWN).otherwise(_health_status()),
        "grade": first_match(grade_rules, "D"),
        "report_grade": first_match(
            {"D": success_rate < 0.9, "C": success_rate < 0.95, "B": avg_latency > 3},
            "A",
        ),
    }
    all_healthy = F.bool_and(F.col("status") == HEALTHY).over(Window.partitionBy())
    overall_health = F.when(all_healthy, "HEALTHY").otherwise("DEGRADED")
    return metrics.withColumns(label_columns).withColumn(
        "overall_health", overall_health
    )


def run_health_check(
    calls: DataFrame, output_dir: str, as_of: datetime | None
) -> DataFrame:
    """Append `current_health` to `health_log`, `performance_log` and `health_alerts`; return it.

    Unhealthy services produce an 'error' alert and degraded services produce a 'warning'.
    """
    spark = calls.sparkSession
    health_log, performance_log, alert_log = (
        StoredTable(spark, f"{output_dir}/{name}")
        for name in ("health_log", "performance_log", "health_alerts")
    )
    health = health_log.append(
        current_health(calls, as_of).withColumn("checked_at", timestamp_ntz_lit(as_of))
    )
    common_columns = (
        "checked_at",
        "api_name",
        "success_rate",
        "avg_response_time",
        "status",
    )
    status = F.col("status")
    level = first_match({"error": status == UNHEALTHY, "warning": status == DEGRADED})
    alerts = health.select(*common_columns, level.alias("level")).dropna(subset="level")
    performance = health.select(*common_columns, "grade")
    run_concurrently(
        spark,
        [
            partial(performance_log.append, performance),
            partial(alert_log.append, alerts),
        ],
    )
    return health.drop("checked_at")


def hourly_checks(calls: DataFrame) -> DataFrame:
    """Compute health per service and clock hour with calls. `checked_at` is the end of the hour."""
    return (
        calls.groupBy(
            "api_name", period_number("called_at", CHECK_PERIOD).alias("hour")
        )
        .agg(
            F.avg(F.col("success").cast("int")).alias("success_rate"),
            F.avg(finite_or_null("response_time")).alias("avg_response_time"),
        )
        .select(
            "api_name",
            period_start(F.col("hour") + 1, CHECK_PERIOD).alias("checked_at"),
            "success_rate",
            "avg_response_time",
            _health_status().alias("status"),
        )
    )


class HealthHistory:
    """Tables of hourly service `performance` and `alerts` for degraded or unhealthy hours."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.performance = StoredTable(spark, f"{folder}/performance_history")
        self.alerts = StoredTable(spark, f"{folder}/alert_history")

    def rebuild(self, calls: DataFrame) -> None:
        """Overwrite both tables with hourly checks from `calls`. All alerts start unresolved."""
        checks = self.performance.replace(hourly_checks(calls))
        failed_checks = checks.filter(F.col("status") != HEALTHY)
        self.alerts.replace(failed_checks.withColumn("resolved", F.lit(False)))

    def expire(self, as_of: datetime | None, retention: timedelta = RETENTION) -> None:
        """Delete performance rows and resolve alerts older than the retention period."""
        is_expired = F.col("checked_at") < timestamp_ntz_lit(as_of) - duration(
            retention
        )
        is_expired = is_expired.eqNullSafe(True)
        retained_checks = self.performance.read().filter(~is_expired)
        alerts = self.alerts.read().withColumn(
            "resolved", F.col("resolved") | is_expired
        )
        write_tasks = [
            partial(self.performance.replace, retained_checks),
            partial(self.alerts.replace, alerts),
        ]
        run_concurrently(self.spark, write_tasks)
