"""Tests for expectations, the quality gate and referential integrity on small tables."""

from datetime import date

import pytest

from tallymill.quality import gate
from tallymill.quality.expectations import (
    expect,
    load_suite,
    save_suite,
    validate,
    validation_report,
)
from tallymill.quality.integrity import ForeignKey, check_foreign_keys
from tallymill.quality.report import publish_profile
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import create_literal_df
from tests.support import stored, collect_sorted_tuples

SUITE = [
    expect("unique", "code"),
    expect("not_null", "code", mostly=75),
    expect("does_not_match", "code", pattern="b+"),
    expect("mean_between", "size", low=0, high=9),
    expect("between", "size", low=0, high=9),
    expect("not_null", "absent"),
]


@pytest.fixture
def codes(spark):
    rows = [{"code": code} for code in ("a", "a", "b", None)]
    return create_literal_df(spark, rows, "code string, size int")


def test_validate_reports_counts_for_each_rule_type(codes):
    results_df = validate(codes, SUITE)
    assert collect_sorted_tuples(
        results_df, "rule_no", "checked", "unexpected", "success"
    ) == [
        (1, 3, 2, False),
        (2, 4, 1, True),
        (3, 3, 1, False),
        (4, None, None, False),
        (5, 0, 0, True),
        (6, None, None, False),
    ]
    report = validation_report(results_df).first()
    assert (report.passed_rules, report.failed_rules) == (2, 4)
    assert [failure.column_name for failure in report.failures] == [
        "code",
        "code",
        "size",
        "absent",
    ]


def test_suite_round_trips_through_json(spark, tmp_path):
    save_suite(spark, SUITE, str(tmp_path / "suite.json"))
    assert load_suite(spark, str(tmp_path / "suite.json")) == SUITE


def test_unknown_rule_raises_on_declaration():
    with pytest.raises(ValueError, match="no rule"):
        expect("unique")


def test_quality_gate_passes_at_thresholds_and_reports_failures(spark, tmp_path):
    df = spark.range(100).selectExpr("greatest(id, 1) AS key", "id - 20 AS amount")
    datasets = {"edge": gate.Dataset(df, "key")}
    gate.require_passed(gate.evaluate_quality(datasets))
    results = gate.evaluate_quality(datasets, gate.Thresholds(uniqueness=1.0))
    with pytest.raises(gate.QualityGateError, match="edge uniqueness 0.9900"):
        gate.require_passed(results)

    log_table = StoredTable(spark, str(tmp_path))
    for day in (1, 2, 2):
        gate.log_quality_results(results, log_table, date(2025, 7, day))
    summary_df = gate.summarize_quality_log(log_table.read(), date(2025, 7, 2))
    assert ("edge", "validity", 0.9, 2, 2) in collect_sorted_tuples(summary_df)


def test_check_foreign_keys_counts_unmatched_keys(spark):
    facts_df = spark.range(6).selectExpr("id % 3 AS known", "nullif(id, 5) AS stray")
    foreign_keys = [
        ForeignKey("known", "members", "id"),
        ForeignKey("stray", "members", "id"),
    ]
    results_df = check_foreign_keys(facts_df, foreign_keys, {"members": spark.range(3)})
    assert collect_sorted_tuples(results_df, "column_name", "unresolved") == [
        ("known", 0),
        ("stray", 2),
    ]


def test_published_profile_includes_schema_and_value_counts(spark, codes, tmp_path):
    profile_df = publish_profile(codes, str(tmp_path), ["code"])
    assert collect_sorted_tuples(profile_df, "column_name", "data_type") == [
        ("code", "string"),
        ("size", "int"),
    ]
    counts_df = stored(spark, tmp_path / "value_counts", "json")
    assert collect_sorted_tuples(counts_df, "value", "row_count") == [
        (None, 1),
        ("a", 2),
        ("b", 1),
    ]
