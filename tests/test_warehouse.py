"""Tests for warehouse loads: keys, batches, reruns and failures."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tallymill.sales.trends import monthly_trend
from tallymill.sources.tables import read_table
from tallymill.warehouse import sql
from tallymill.warehouse.calendar import Calendar, Holiday
from tallymill.warehouse.facts import build_daily_rollup, build_date_filter
from tests.support import collect_sorted_tuples

LOAD_TIME = datetime(2025, 7, 1, 6)


def has_consecutive_line_numbers(facts_df):
    expected_line_number = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy("line_item_number")
    )
    return (
        facts_df.withColumn("place", expected_line_number)
        .filter("place != line_item_number")
        .isEmpty()
    )


def test_calendar_uses_configured_date_range_and_fiscal_start(spark):
    calendar = Calendar(date(2024, 6, 30), date(2024, 7, 1), fiscal_start_month=7)
    calendar_df = calendar.days(spark, today=date(2024, 9, 1))
    columns = ("date_key", "fiscal_year", "fiscal_month", "is_current_quarter")
    assert collect_sorted_tuples(calendar_df, *columns) == [
        (20240630, 2023, 12, False),
        (20240701, 2024, 1, True),
    ]


def test_holidays_recur_unless_year_is_specified(spark):
    holidays = (Holiday("Easter", 3, 31, year=2024), Holiday("Leap Day", 2, 29))
    holidays_df = (
        Calendar(holidays=holidays).days(spark, today=None).filter("is_holiday")
    )
    expected = [(20200229, "Leap Day"), (20240229, "Leap Day"), (20240331, "Easter")]
    assert collect_sorted_tuples(holidays_df, "date_key", "holiday_name") == expected
