"""Tests for sales queries with no exact expected output: estimates, predictions and anomalies."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallymill.sales import queries, sql
from tallymill.sales.anomalies import detect_anomalies
from tallymill.sales.churn import churn_probabilities
from tallymill.sales.forecast import revenue_forecast
from tallymill.sources.tables import read_table
from tallymill.warehouse.dimensions import customer_members
from tallymill.warehouse.facts import parse_sales_lines
from tests.support import assert_same_rows, table, collect_sorted_tuples


def make_sale(day, **overrides):
    defaults = {
        "product_id": "P1",
        "quantity": "1",
        "unit_price": "10",
        "discount": "0",
    }
    return {"transaction_id": "T1", "transaction_date": day, **defaults, **overrides}


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_model_meets_baselines_without_data_leakage(spark, sample_dir):
    scored_pdf = (
        queries.customer_churn_probability(spark, sample_dir)
        .orderBy("customer_id")
        .toPandas()
    )
    labels = scored_pdf.churned
    predictions = scored_pdf.churn_probability
    recency_auc = compute_roc_auc(scored_pdf.days_since_last_purchase, labels)
    assert compute_roc_auc(predictions, labels) >= recency_auc - 0.02
    assert ((predictions - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)

    lines_df = parse_sales_lines(read_table(spark, sample_dir, "stg_sales"))
    history_df = lines_df.filter(F.col("sale_date") <= queries.CHURN_CUTOFF)
    customers_df = customer_members(read_table(spark, sample_dir, "stg_customers"))
    history_scores_df = churn_probabilities(
        history_df, customers_df, queries.CHURN_CUTOFF
    ).orderBy("customer_id")
    np.testing.assert_allclose(
        history_scores_df.toPandas().churn_probability, predictions, atol=1e-9
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    daily_pdf = (
        queries.daily_revenue_forecast(spark, sample_dir)
        .drop("forecast_date")
        .toPandas()
    )
    mse = (
        daily_pdf.astype(float)
        .sub(daily_pdf.actual_revenue.astype(float), axis=0)
        .pow(2)
        .mean()
    )
    assert mse.forecast_revenue < mse.baseline_revenue


def test_forecast_reproduces_weekly_pattern_and_ignores_data_after_cutoff(spark):
    cutoff = date(2024, 6, 3)
    history_dates = [cutoff - timedelta(days=offset) for offset in range(35)]
    rows = [make_sale(day, quantity=str(day.weekday())) for day in history_dates]
    rows.append(make_sale(cutoff + timedelta(days=1), quantity="9999"))
    forecast_df = revenue_forecast(
        parse_sales_lines(table(spark, "stg_sales", rows)), cutoff, 7
    )
    forecast_dates = [cutoff + timedelta(days=offset) for offset in range(1, 8)]
    expected = [(day, 10.0 * day.weekday()) for day in forecast_dates]
    assert_same_rows(
        collect_sorted_tuples(forecast_df, "forecast_date", "forecast_revenue"),
        expected,
    )


def test_only_injected_anomalies_are_flagged(spark):
    closed_day = date(2024, 3, 20)
    spike_day = date(2024, 3, 28)
    normal_day = date(2024, 1, 5)
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(100)]
    rows = [
        make_sale(day)
        for day in days
        if day != closed_day
        for _ in range(30 if day == spike_day else 10)
    ]
    rows += [
        make_sale(normal_day, unit_price="99"),
        make_sale(normal_day, unit_price="0.10"),
        make_sale(normal_day, quantity="40"),
        make_sale(normal_day, discount="11", product_id="rare"),
        make_sale(normal_day, unit_price="unreadable", discount="5"),
    ]
    anomalies_df = detect_anomalies(parse_sales_lines(table(spark, "stg_sales", rows)))
    assert collect_sorted_tuples(
        anomalies_df, "scope", "sale_date", "reason", "observed", "expected"
    ) == [
        ("day", closed_day, "lines_low", 0.0, 10.0),
        ("day", closed_day, "revenue_low", 0.0, 100.0),
        ("day", spike_day, "lines_high", 30.0, 10.0),
        ("day", spike_day, "revenue_high", 300.0, 100.0),
        ("line", normal_day, "discount_above_gross", 11.0, 10.0),
        ("line", normal_day, "price_high", 99.0, 10.0),
        ("line", normal_day, "price_low", 0.1, 10.0),
        ("line", normal_day, "quantity_high", 40.0, 1.0),
    ]


def test_line_anomaly_rate_is_low_on_sample_data(spark, sample_dir):
    flagged_count = (
        queries.sales_anomaly_flags(spark, sample_dir).filter("scope = 'line'").count()
    )
    assert 0 < flagged_count < 0.01 * read_table(spark, sample_dir, "stg_sales").count()


def test_forecast_gives_oldest_history_nonzero_weight(spark):
    cutoff = date(2024, 6, 3)
    rows = [make_sale(cutoff), make_sale(cutoff - timedelta(weeks=150, days=6))]
    forecast_df = revenue_forecast(
        parse_sales_lines(table(spark, "stg_sales", rows)), cutoff, 7
    )
    revenues = [
        revenue
        for _, revenue in collect_sorted_tuples(
            forecast_df, "forecast_date", "forecast_revenue"
        )
    ]
    assert 0 == revenues[1] < revenues[0] < revenues[6] / 10


def test_holiday_closure_is_not_flagged_as_anomaly(spark):
    days = [date(2024, 10, 1) + timedelta(days=offset) for offset in range(100)]
    rows = [make_sale(day) for day in days if day != date(2024, 12, 25)]
    assert detect_anomalies(
        parse_sales_lines(table(spark, "stg_sales", rows))
    ).isEmpty()


def test_manual_entries_are_checked_against_point_of_sale_baseline(spark, tmp_path):
    day = date(2024, 1, 5)
    manual_rows = [make_sale(day, unit_price="100")] * 20
    manual_rows += [make_sale(day, quantity="22"), make_sale(day, unit_price="8")]
    for name, rows in (
        ("stg_sales", [make_sale(day)] * 10),
        ("keyed_sales", manual_rows),
    ):
        table(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    anomalies_df = queries.keyed_sales_typing_errors(spark, str(tmp_path))
    assert collect_sorted_tuples(anomalies_df.groupBy("reason").count()) == [
        ("price_high", 20),
        ("quantity_high", 1),
    ]
