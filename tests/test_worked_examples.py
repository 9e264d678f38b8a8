"""Test reports on small synthetic tables against manually derived column types and results.

The input rows cover the reports' threshold boundaries, ties and rounding edge cases.
"""

import json
import re
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.cli import find_queries
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.tables import read_table
from tallymill.warehouse.dimensions import DIMENSIONS
from tallymill.warehouse.facts import (
    build_daily_store_summary_from_lines,
    parse_sales_lines,
)
from tests.awkward import ARROW_TYPES
from tests.support import assert_same_rows, get_physical_plan

QUERIES = find_queries()


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_trip(pickup, dropoff, miles, fare, tip, total, payment_type, *coordinates):
    return (
        f"2024-01-{pickup}",
        f"2024-01-{dropoff}",
        1,
        miles,
        fare,
        tip,
        total,
        payment_type,
        *coordinates,
    )


def listing(**fields):
    return json.dumps(fields)


def call(call_id, api_name, hour, endpoint, response_time, body):
    call_metadata = (
        call_id,
        api_name,
        datetime(2025, 1, 1, hour),
        endpoint,
        "Peru",
        response_time,
    )
    return (*call_metadata, 200 if body else 500, bool(body), json.dumps(body))


AIRPORT_CORNERS = (-73.79, 40.66, -73.85, 40.76)
LISTINGS = [
    listing(
        name="Sofa",
        category="b",
        actual_price="99.995",
        sale_price="79.996",
        rating="4.45",
    ),
    listing(
        category="a",
        actual_price="$100",
        sale_price="79.9",
        rating="4",
        rating_count="50.9",
    ),
    *[listing(name="Lamp shade", actual_price="25", rating=" ")] * 10,
    "[]",
]
INPUT_TABLES = {
    "stg_sales": make_records(
        "transaction_id transaction_date customer_id product_id store_id quantity unit_price "
        "discount payment_method promotion_code",
        ("T1", "2024-01-31", "C1", "P1", "S1", "2", "250", "0", "Card", None),
        ("T2", "2024-02-29", "C1", "P2", "S1", "2.0", "10", "5", "card", "X"),
        ("T3", "2025-06-24", "C2", "P2", "S2", "1", "499.995", "0.01", "Card", "X"),
        ("T4", "2025-06-28", "nobody", "P1", "S2", "1", "0.01", "0", "Card", ""),
        ("T4", "2024-02-31", None, "P1", "S2", "3", "1", "0", "card", None),
        (None, "2025-06-28", "C1", "P1", "S1", "9", "9", "0", "Card", None),
    ),
    "stg_customers": make_records(
        "row_no customer_id segment state city",
        (2, "C1", "Later", "N", "Later"),
        (1, "C1", "Home", "N", "Port"),
        (3, "C2", None, "N", "port"),
    ),
    "stg_products": make_records(
        "row_no product_id product_name category price listing",
        (1, "P1", "Mug", "Kitchen >Cups", "25", None),
        (2, "P2", "Mug", "Kitchen >Pots", "25.01", None),
        *[
            (10 + i, None, None, None, None, listing_json)
            for i, listing_json in enumerate(LISTINGS)
        ],
    ),
    "stg_stores": make_records(
        "row_no store_id store_name size_sqft",
        (1, "S1", "A", "0"),
        (2, "S2", "B", "800"),
    ),
    "web_transactions": make_records(
        "customer_id product_id transaction_date quantity total_amount",
        *[(f"W{i}", "P9", f"2025-06-2{i}", 1, f"{i}0") for i in range(1, 6)],
        ("W5", "P1", "soon", None, "-0.01"),
        (None, "P1", None, 2, "0"),
        (None, "P2", None, None, "free"),
    ),
    "retail_orders": make_records(
        "row_id order_date ship_date customer_id customer_name category sales_amount profit_amount",
        (1, None, "2024-01-09", "R1", "Ann", "Desk", Decimal("1000"), Decimal("-0.05")),
        (2, "2024-01-05", "2024-01-02", None, "Ann", "Desk", Decimal("1000.01"), None),
        (3, "2024-01-05", "2024-01-06", None, "ann", None, None, Decimal("7")),
    ),
    "taxi_trips": make_records(
        "tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance fare_amount "
        "tip_amount total_amount payment_type pickup_longitude pickup_latitude dropoff_longitude "
        "dropoff_latitude",
        *[make_trip("06 23:55:00", "07 00:05:00", 1, 10, 10, 20, 1, -73.9855, 40.85)]
        * 100,
        *[make_trip("07 08:00:00", "07 08:20:00", 5, 20, None, 30, 5, *AIRPORT_CORNERS)]
        * 99,
        make_trip("07 08:00:00", "07 08:01:00", 2, 0, 3, -10, None),
    ),
    "campaign_customers": make_records(
        "person_id year_birth education income mnt_wines",
        (1, 1999, "PhD", 75_000, 2_000),
        (2, 1969, "PhD", 80_000, 1_000),
        (3, 1968, "PhD", 85_000, 1_001),
        (4, 1994, "phd", 40_000, 300),
        (5, None, None, None, None),
    ),
    "media_titles": make_records(
        "show_id title release_year content_type",
        ("s1", "Dune", 1990, "Movie"),
        ("s1", "dune", 1991, "Movie"),
        ("s2", None, 2020, None),
        (None, None, 2020, None),
        ("s3", "Dune", None, "Movie"),
    ),
    "api_calls": make_records(
        "call_id api_name called_at endpoint subject response_time status_code success body",
        call(
            1,
            "economy",
            11,
            "gdp",
            1,
            [{}, [{"date": "2020", "value": 5}, {"date": "20"}]],
        ),
        call(2, "case_stats", 12, "current", 2, {"cases": 80, "deaths": 4}),
        call(3, "case_stats", 12, "current", 4, {"cases": 50}),
        call(4, "case_stats", 9, "current", 9, None),
    ),
}

# Query name -> (column types, *expected rows); `money` is shorthand for decimal(38,2).
EXPECTED_RESULTS = {
    "sales_by_product": (
        "string string string bigint money bigint",
        ("Mug", "Kitchen ", None, 8, 1003, 3),
    ),
    "sales_by_category": (
        "string bigint money bigint double",
        ("Kitchen ", 2, 1003, 8, 152.202),
    ),
    "sales_by_customer_segment": (
        "string bigint money double bigint",
        ("Home", 1, 500, 250.0, 3),
        (None, 1, Decimal("499.99"), 499.99, 1),
    ),
    "sales_by_customer_city": (
        "string string bigint money double",
        ("N", "Port", 1, 500, 250.0),
        ("N", "port", 1, Decimal("499.99"), 499.99),
    ),
    "sales_by_payment_method": (
        "string bigint money double money",
        ("Card", 3, 1000, 1000 / 3, Decimal("0.01")),
        ("card", 2, 3, 1.5, 5),
    ),
    "sales_by_store": (
        "string string string string money bigint bigint double double",
        ("S1", "A", None, None, 500, 2, 1, 250.0, None),
        ("S2", "B", None, None, 503, 2, 2, 503 / 3, 0.62875),
    ),
    "store_efficiency_ranking": (
        "string string money bigint bigint double double double double int int int string",
        ("S1", "A", 500, 2, 1, 250.0, None, 0.5, 250.0, 1, 2, 1, "Top Performer"),
        ("S2", "B", 500, 2, 2, 250.0, 0.63, 1.0, 250.0, 1, 1, 1, "Top Performer"),
    ),
    "promotion_lift": (
        "string bigint bigint money money double double double double double double",
        (
            "X",
            2,
            2,
            Decimal("5.01"),
            Decimal("499.99"),
            2.51,
            250.0,
            167.67,
            1.0,
            49.1,
            99.8,
        ),
    ),
    "customer_rfm_classes": (
        "string string int bigint money int int int string",
        ("C1", "Home", 488, 2, 500, 1, 2, 2, "Lost Customers"),
        ("C2", None, 7, 1, Decimal("499.99"), 5, 1, 1, "New Customers"),
    ),
    "customer_cohort_retention": (
        "date int bigint bigint double",
        (date(2024, 1, 1), 0, 1, 1, 100.0),
        (date(2025, 6, 1), 0, 1, 1, 100.0),
    ),
    "sales_monthly_trend": (
        "int int string money bigint bigint double",
        (2024, 1, "January", 500, 1, 1, 500.0),
        (2024, 2, "February", 0, 1, 1, 0.0),
        (2025, 6, "June", 500, 2, 2, 250.0),
    ),
    "sales_daily_trend": (
        "date string money bigint bigint double money double",
        (date(2024, 1, 31), "Weekday", 500, 1, 1, 500.0, None, None),
        (date(2024, 2, 29), "Weekday", 0, 1, 1, 250.0, None, None),
        (date(2025, 6, 24), "Weekday", Decimal("499.99"), 1, 1, 333.33, None, None),
        (date(2025, 6, 28), "Weekend", Decimal("0.01"), 1, 1, 250.0, None, None),
    ),
    "sales_weekend_split": (
        "string bigint money double bigint",
        ("Weekday", 3, Decimal("999.99"), 333.33, 2),
        ("Weekend", 1, Decimal("0.01"), 0.01, 1),
    ),
    "product_monthly_growth": (
        "string string string int int money bigint money double double",
        ("Mug", "Kitchen ", None, 2024, 2, 0, 1, 500, -100.0, -50.0),
        ("Mug", "Kitchen ", None, 2025, 6, 500, 2, 0, None, 100.0),
    ),
    "customer_360": (
        "string bigint money decimal(12,2) date date int int int int string",
        ("W1", 1, 10, 10, *[date(2025, 6, 21)] * 2, 10, 1, 1, 1, "Lost Customers"),
        ("W2", 1, 20, 20, *[date(2025, 6, 22)] * 2, 9, 2, 2, 2, "At Risk"),
        ("W3", 1, 30, 30, *[date(2025, 6, 23)] * 2, 8, 3, 3, 3, "Potential Loyalists"),
        ("W4", 1, 40, 40, *[date(2025, 6, 24)] * 2, 7, 4, 4, 4, "Loyal Customers"),
        (
            "W5",
            2,
            Decimal("49.99"),
            25,
            *[date(2025, 6, 25)] * 2,
            6,
            5,
            5,
            5,
            "Champions",
        ),
    ),
    "web_product_performance": (
        "string string string bigint money decimal(12,2) bigint decimal(20,2)",
        (
            "P1",
            "Kitchen >Cups",
            "Budget",
            2,
            *[Decimal("-0.01")] * 2,
            1,
            Decimal("-0.01"),
        ),
        ("P2", "Kitchen >Pots", "Mid-range", 0, 0, None, 0, None),
    ),
    "retail_category_performance": (
        "string bigint money money double double",
        ("Desk", 2, Decimal("2000.01"), Decimal("-0.05"), -0.005, -1.5),
        (None, 1, None, 7, 0.0, 1.0),
    ),
    "retail_top_customers": (
        "string string string bigint money double money",
        ("Ann", None, None, 2, Decimal("2000.01"), 1000.005, Decimal("-0.05")),
        ("ann", None, None, 1, None, None, 7),
    ),
    "retail_high_value_customers": ("string money", (None, Decimal("1000.01"))),
    "retail_line_moving_average": (
        "bigint date decimal(12,2) decimal(12,2) double",
        (2, date(2024, 1, 5), Decimal("1000.01"), None, 1000.01),
        (3, date(2024, 1, 5), None, Decimal("1000.01"), 1000.01),
        (1, None, 1000, None, 1000.005),
    ),
    "taxi_hourly_demand": (
        "int bigint double double double",
        (8, 99, 5.0, 30.0, None),
        (23, 100, 1.0, 20.0, 100.0),
    ),
    "taxi_weekday_demand": (
        "int string bigint double double",
        (1, "Sunday", 99, 5.0, 30.0),
        (7, "Saturday", 100, 1.0, 20.0),
    ),
    "taxi_distance_bands": (
        "string bigint double double",
        ("Short (≤1 mi)", 100, 10.0, 20.0),
        ("Medium (1-5 mi)", 99, 20.0, 30.0),
    ),
    "taxi_peak_hours": (
        "int bigint double double int",
        (8, 100, 29.6, 2960.0, 1),
        (23, 100, 20.0, 2000.0, 2),
    ),
    "taxi_pickup_hotspots": (
        "decimal(6,3) decimal(6,3) bigint double double",
        (Decimal("-73.986"), Decimal("40.85"), 100, 1.0, 20.0),
    ),
    "taxi_airport_trips": (
        "string bigint double double double",
        ("JFK Airport", 99, 5.0, 30.0, 20.0),
        ("LGA Airport", 99, 5.0, 30.0, 20.0),
    ),
    "taxi_grid_revenue": (
        "string bigint double double",
        ("4085_-7399", 100, 2000.0, 1.0),
    ),
    "taxi_running_fare": (
        "int bigint timestamp_ntz double double bigint",
        *[(23, i, datetime(2024, 1, 6, 23, 55), 20.0, 20.0, i) for i in range(1, 101)],
        *[(8, i, datetime(2024, 1, 7, 8), 30.0, 30.0, i) for i in range(1, 100)],
    ),
    "taxi_tips_by_payment": (
        "int string bigint double double",
        (1, "Credit Card", 100, 1.0, 20.0),
        (None, "Unknown", 1, 0.0, -10.0),
    ),
    "campaign_education_income": (
        "string bigint double double double double double double double double",
        ("PhD", 3, 80e3, 5e3, 75e3, 77.5e3, 80e3, 82.5e3, 85e3, 136 / 3),
        ("phd", 1, 40e3, None, 40e3, 40e3, 40e3, 40e3, 40e3, 30.0),
    ),
    "campaign_income_pivot": (
        "string double double double double",
        ("PhD", 85e3, 80e3, 75e3, None),
        ("phd", None, None, None, 40e3),
    ),
    "campaign_population_shares": (
        "string string bigint double double double",
        ("all", "all", 5, 100.0, 280e3, 56e3),
        ("education", "PhD", 3, 60.0, 240e3, 80e3),
        ("education", "phd", 1, 20.0, 40e3, 40e3),
        ("segment", "Premium", 1, 20.0, 85e3, 85e3),
        ("segment", "High-Income", 1, 20.0, 80e3, 80e3),
        ("segment", "Middle-Income", 1, 20.0, 75e3, 75e3),
        ("segment", "Budget", 2, 40.0, 40e3, 20e3),
    ),
    "campaign_rolling_income": (
        "bigint double double",
        (4, 40e3, 40e3),
        (1, 75e3, 57.5e3),
        (2, 80e3, 65e3),
        (3, 85e3, 70e3),
        (5, None, 70e3),
    ),
    "campaign_audience_filters": (
        "string bigint double int double",
        ("working_affluent", 1, 75e3, 25, 77.5),
        ("working_affluent", 2, 80e3, 55, 85.5),
        ("advanced_degrees", 1, 75e3, 25, 77.5),
        ("advanced_degrees", 2, 80e3, 55, 85.5),
        ("advanced_degrees", 3, 85e3, 56, 90.6),
    ),
    "titles_duplicate_content": (
        "string string int string bigint bigint",
        ("s1", "Dune", 1990, "Movie", 2, 1),
        ("s1", "dune", 1991, "Movie", 2, 1),
        ("s2", None, 2020, None, 1, 2),
        (None, None, 2020, None, 1, 2),
    ),
    "titles_year_histogram": (
        "int double double bigint double",
        (1, 1990.0, 1991.0, 1, 25.0),
        (2, 1991.0, 1992.0, 1, 25.0),
        *[
            (bucket, 1989.0 + bucket, 1990.0 + bucket, 0, 0.0)
            for bucket in range(3, 30)
        ],
        (30, 2019.0, 2020.0, 2, 50.0),
    ),
    "api_health_check": (
        "string bigint bigint double double timestamp_ntz string string string string",
        ("economy", 0, 0, 0.0, 0.0, None, "unknown", "D", "D", "DEGRADED"),
        (
            "case_stats",
            2,
            0,
            1.0,
            3.0,
            datetime(2025, 1, 1, 12),
            "healthy",
            "C",
            "A",
            "DEGRADED",
        ),
    ),
    "api_gdp_series": (
        "string int double timestamp_ntz",
        ("Peru", 2020, 5.0, datetime(2025, 1, 1, 11)),
    ),
    "country_case_rates": (
        "string bigint bigint bigint double double bigint boolean",
        ("Peru", 50, 4, None, 8.0, None, 80, True),
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in INPUT_TABLES.items():
        schema = pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[table_name].items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, worked_dir) -> dict[str, Future]:
    """Return a future of (column types, rows) per query. The jobs are small, so they run concurrently."""

    def run_query(name: str) -> tuple[list[str], list]:
        df = QUERIES[name](spark, worked_dir)
        return [
            dtype.replace("decimal(38,2)", "money") for _, dtype in df.dtypes
        ], df.collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_types_and_rows(results, name):
    (actual_types, actual_rows), (expected_types, *expected_rows) = (
        results[name].result(),
        EXPECTED_RESULTS[name],
    )
    assert actual_types == expected_types.split()
    assert_same_rows(actual_rows, expected_rows)


def test_store_reports_scan_sales_lines_once(spark, worked_dir):
    source_dfs = {
        dimension: read_table(spark, worked_dir, dimension.feed)
        for dimension in DIMENSIONS
    }
    dimension_dfs = {
        dimension: dimension.additions(None, source_df)
        for dimension, source_df in source_dfs.items()
    }
    sales_lines_df = parse_sales_lines(read_table(spark, worked_dir, "stg_sales"))
    ranking_df = QUERIES["store_efficiency_ranking"](spark, worked_dir)
    for report_df in (
        ranking_df,
        build_daily_store_summary_from_lines(sales_lines_df, dimension_dfs),
    ):
        assert (
            len(
                re.findall("ReadSchema: .*transaction_id", get_physical_plan(report_df))
            )
            == 1
        )
