"""Response data and service health queries over the `api_calls` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.reshape import union_with_labels
from tallymill.plans.scratch import new_scratch_dir
from tallymill.services import series, snapshot
from tallymill.services.breaker import run_breaker_replay
from tallymill.services.dashboard import export_dashboard
from tallymill.services.health import HealthHistory, latest_call_time, run_health_check
from tallymill.services.outages import detect_outages
from tallymill.services.response_quality import response_quality
from tallymill.sources.tables import read_table


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_calls")


def api_case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case counts per country, keeping the latest revision for each day."""
    return series.build_case_history(_read_calls(spark, data_dir))


def api_gdp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual GDP per country, keeping the latest revision for each year."""
    return series.build_gdp_series(_read_calls(spark, data_dir))


def country_case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest counts and death and recovery rates; flag the top five peaks."""
    return series.case_rates(_read_calls(spark, data_dir))


def country_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the country snapshot, merged from three services with fallbacks."""
    return snapshot.refresh_snapshot(
        _read_calls(spark, data_dir), new_scratch_dir(spark, "services")
    )


def country_integration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize country coverage and fallback usage across the three services."""
    responses = snapshot.latest_responses(_read_calls(spark, data_dir))
    return snapshot.build_integration_report(snapshot.country_snapshot(responses))


def api_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-service status and grades, plus overall health, for the last hour of the log."""
    calls = _read_calls(spark, data_dir)
    return run_health_check(
        calls, new_scratch_dir(spark, "services"), latest_call_time(calls)
    )


def api_history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hourly checks and alerts after applying the 30-day retention policy."""
    calls = _read_calls(spark, data_dir)
    history = HealthHistory(spark, new_scratch_dir(spark, "services"))
    history.rebuild(calls)
    history.expire(latest_call_time(calls))
    tables = {"performance": history.performance.read(), "alert": history.alerts.read()}
    return union_with_labels("record_kind", tables)


def api_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard and return its daily report."""
    calls = _read_calls(spark, data_dir)
    return export_dashboard(
        calls, new_scratch_dir(spark, "services"), latest_call_time(calls)
    )


def api_response_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's quality score, its service's rolling average and an alert flag."""
    return response_quality(_read_calls(spark, data_dir))


def api_circuit_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simulated circuit breaker decision for each call."""
    output_dir = new_scratch_dir(spark, "services")
    return run_breaker_replay(_read_calls(spark, data_dir), output_dir).drop(
        "called_at"
    )


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service outages (five or more consecutive failures) with start and recovery times."""
    return detect_outages(_read_calls(spark, data_dir))
