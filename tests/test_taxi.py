"""Tests for trip preparation, approximate quantiles and tuning reports."""

import math

from tallymill.sources import files
from tallymill.sources.tables import read_table
from tallymill.taxi import queries, sql
from tallymill.taxi.demand import by_hour
from tests.support import get_physical_plan


def test_hourly_demand_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(queries.taxi_hourly_demand(spark, sample_dir))
    assert "LessThan(fare_amount,200.0)" in plan
    assert "pickup_longitude" not in plan


def test_high_cardinality_partition_key_reduces_skew(spark, sample_dir):
    balance_rows = queries.taxi_partition_balance(spark, sample_dir).collect()
    skew_by_key = {row.candidate: row.skew_ratio for row in balance_rows}
    assert 1 <= skew_by_key["pickup_day"] < skew_by_key["payment_type"]


def test_layout_benchmarks_use_uncached_run_as_baseline(spark, sample_dir):
    benchmarks = queries.taxi_layout_trials(spark, sample_dir).collect()
    assert [row.layout for row in benchmarks] == ["uncached", "cached", "cached"]
    assert benchmarks[0].speed_up == 1
