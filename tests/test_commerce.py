"""Tests for the daily pipeline: ingestion, the quality gate, upserts, insights and retries."""

from datetime import date
from decimal import Decimal

import pytest

from tallymill.commerce import profiles, sql
from tallymill.commerce.completed import run_completed_report
from tallymill.commerce.daily_run import DailyRun
from tallymill.commerce.ingest import SOURCES, ingest_sources
from tallymill.commerce.insights import publish_insights
from tallymill.plans.runlog import read_run_log
from tallymill.quality import gate
from tallymill.sources.formats import write_files
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import create_literal_df, read_table
from tests.support import (
    assert_matches_sql,
    fail,
    with_task_failure,
    stages,
    stored,
    collect_sorted_tuples,
)

DAY = date(2025, 7, 1)


@pytest.fixture(scope="module")
def paths(spark, sample_dir, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("sources")
    for name, source in SOURCES.items():
        write_files(
            read_table(spark, sample_dir, source.table), str(source_dir / name), "csv"
        )
    return {name: str(source_dir / name) for name in SOURCES}


def test_daily_run_resumes_from_failed_stage_and_is_idempotent(
    spark, paths, sample_dir, tmp_path, monkeypatch
):
    job = DailyRun(spark, paths, str(tmp_path), DAY)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patch.setattr(DailyRun, "load_customers", fail)
        job.run()
    result = job.run().first()
    assert stages(spark, tmp_path).count(("ingest", "SUCCESS")) == 1
    assert (result.status, result.metrics_logged, result.platform_score) == (
        "SUCCESS",
        12,
        1.0,
    )

    assert job.run().first() == result
    assert (
        stored(spark, tmp_path / "customer_analytics").count()
        == result.customers_loaded
    )
    assert_matches_sql(
        stored(spark, tmp_path / "customer_profiles"), sample_dir, sql.CUSTOMER_360
    )
    assert (
        len(stored(spark, tmp_path / "insights_report", "json").first().quality_checks)
        == 12
    )
    assert not (tmp_path / "alerts").exists()


def test_missing_source_fails_quality_gate_despite_stale_staged_data(
    spark, paths, tmp_path
):
    ingest_sources(spark, paths, str(tmp_path), DAY)
    broken_paths = paths | {"web": str(tmp_path / "absent.csv")}
    result = DailyRun(spark, broken_paths, str(tmp_path), DAY).run().first()
    assert (result.status, result.quality_pass_rate) == ("FAILED", 0.6667)
    assert result.platform_score is None
    assert not (tmp_path / "customer_profiles").exists()
    assert stored(spark, tmp_path / "quality_log").count() == 12
    assert stages(spark, tmp_path)[-1] == ("run", "FAILED")
    alerts = collect_sorted_tuples(stored(spark, tmp_path / "alerts"), "alert_type")
    assert alerts == [("failed_ingestion",), ("low_platform_score",), ("low_quality",)]


def test_failed_source_does_not_block_other_sources(spark, paths, tmp_path):
    # Synthetic product catalogue with a non-numeric row number.
    header = ",".join(SOURCES["products"].columns)
    (tmp_path / "bad.csv").write_text(f"{header}\nfirst,P1,,,,,\n")
    broken_paths = paths | {"products": str(tmp_path / "bad.csv")}
    summary_df = ingest_sources(spark, broken_paths, str(tmp_path / "output"), DAY)
    statuses = collect_sorted_tuples(summary_df, "source", "status")
    assert statuses == [
        ("products", "failed"),
        ("retail", "success"),
        ("web", "success"),
    ]
    assert (
        "profit_ratio" in stored(spark, tmp_path / "output" / "staged_retail").columns
    )


def test_analytics_refresh_preserves_data_on_failure_and_is_idempotent(spark, tmp_path):
    rows = [("a", "2024-12-01"), ("b", "2024-12-31"), ("b", "2025-01-01")]
    purchases_df = create_literal_df(
        spark,
        [{"customer_id": customer, "day": day, "amount": 5} for customer, day in rows],
        "customer_id string, day date, amount decimal(12,2)",
    )
    first_run_date = date(2025, 1, 1)
    initial_rows = collect_sorted_tuples(
        profiles.refresh_analytics(purchases_df, str(tmp_path), first_run_date)
    )
    with pytest.raises(Exception, match="made-up failure"):
        profiles.refresh_analytics(
            with_task_failure(purchases_df), str(tmp_path), DAY, first_run_date
        )
    assert (
        collect_sorted_tuples(stored(spark, tmp_path / "customer_analytics"))
        == initial_rows
    )
    for _ in range(2):
        refreshed_df = profiles.refresh_analytics(
            purchases_df, str(tmp_path), DAY, first_run_date
        )
    assert collect_sorted_tuples(
        refreshed_df, "customer_id", "total_orders", "created_on", "updated_on"
    ) == [
        ("a", 1, first_run_date, first_run_date),
        ("b", 2, first_run_date, DAY),
    ]
    log_entries = collect_sorted_tuples(
        read_run_log(spark, str(tmp_path)), "status", "records"
    )
    assert log_entries == [
        ("FAILED", None),
        ("SUCCESS", 1),
        ("SUCCESS", 1),
        ("SUCCESS", 2),
    ]


def test_insights_recommend_retention_winback_and_quality_review(spark, tmp_path):
    low_quality_dataset = gate.Dataset(spark.range(4).selectExpr("-1 AS key"), "key")
    quality_log = StoredTable(spark, str(tmp_path / "quality_log"))
    gate.log_quality_results(
        gate.evaluate_quality({"poor": low_quality_dataset}), quality_log, DAY
    )
    scored_df = spark.range(1).selectExpr(
        "'At Risk' AS customer_segment", "1.50 AS total_spent", "1 AS total_orders"
    )
    publish_insights(scored_df, str(tmp_path), DAY)
    report = stored(spark, tmp_path / "insights_report", "json").first()
    assert report.top_segment == "At Risk"
    expected = ["customer_retention", "customer_winback", "data_quality_review"]
    assert report.recommendations == expected


def test_completed_transactions_extract_and_reports(spark, tmp_path):
    transactions_path = tmp_path / "t.csv"
    customers_path = tmp_path / "c.csv"
    output_dir = tmp_path / "output"
    transactions_path.write_text(
        "id,status,total_amount\n"
        "1,completed,10.50\n2,completed,-0.5\n3,completed,?\n4,Completed,9\n"
    )
    with pytest.raises(FileNotFoundError):
        run_completed_report(
            spark, str(transactions_path), str(customers_path), str(output_dir)
        )
    assert not (output_dir / "completed_transactions").exists()

    customers_path.write_text("id,city\n1,Port\n1,Port\n2,\n")
    report_df = run_completed_report(
        spark, str(transactions_path), str(customers_path), str(output_dir)
    )
    assert collect_sorted_tuples(report_df) == [
        ("city", None, 1, None),
        ("city", "Port", 2, None),
        ("completed", None, 3, Decimal("10.00")),
    ]
    extract_df = stored(spark, output_dir / "completed_transactions", "csv")
    assert collect_sorted_tuples(extract_df, "id") == [("1",), ("2",), ("3",)]
    assert ("check_transactions", 5) in collect_sorted_tuples(
        read_run_log(spark, str(output_dir)), "stage", "records"
    )


def test_source_check_rejects_file_with_missing_columns(spark, tmp_path):
    # Simulate a malformed source file.
    (tmp_path / "web").write_text("???")
    (tmp_path / "products").write_text(",".join(SOURCES["products"].columns))
    paths = {name: str(tmp_path / name) for name in SOURCES}
    result = DailyRun(spark, paths, str(tmp_path), date(2025, 7, 1)).check_sources()
    assert result["errors"].keys() == {"web", "retail"} and result[
        "rate"
    ] == pytest.approx(1 / 3)
