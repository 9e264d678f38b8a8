"""Tests for the circuit breaker, country snapshot, health logs and dashboard."""

import random
from datetime import datetime, timedelta

import pytest

from tallymill.services import dashboard, sql
from tallymill.services.health import run_health_check
from tallymill.services.snapshot import refresh_snapshot
from tallymill.sources.tables import read_table
from tests.support import stored, table, collect_sorted_tuples

NOON = datetime(2025, 6, 30, 12)
SECOND = timedelta(seconds=1)
DECISION_COLUMNS = ("call_id", "api_name", "decision", "failure_count", "state_after")


def test_health_checks_append_to_logs_and_alert_by_severity(spark, tmp_path):
    defaults = {"called_at": NOON, "success": True, "response_time": 1.0}
    rows = [
        {**defaults, "api_name": "sound"},
        {**defaults, "api_name": "slow", "response_time": 6.0},
        {**defaults, "api_name": "down", "success": False},
        {**defaults, "api_name": "quiet", "called_at": NOON - timedelta(hours=1)},
    ]
    for _ in range(2):
        health_df = run_health_check(
            table(spark, "api_calls", rows), str(tmp_path), NOON
        )
    assert ("quiet", "unknown") in collect_sorted_tuples(
        health_df, "api_name", "status"
    )
    for log_name in ("health_log", "performance_log"):
        assert stored(spark, tmp_path / log_name).count() == 8
    alerts = collect_sorted_tuples(
        stored(spark, tmp_path / "health_alerts").distinct(), "api_name", "level"
    )
    assert alerts == [("down", "error"), ("slow", "warning")]
