"""Value-level tests for column expressions. Malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallymill.functions import dates, jsonvalues, labels, numbers, parsing, text
from tallymill.sources.tables import create_literal_df


@pytest.fixture
def check(spark):
    """Check an expression over a column `x` against a mapping from input to expected output."""

    def assert_cases(expression, cases, data_type="string"):
        df = create_literal_df(
            spark, [{"x": value} for value in cases], f"x {data_type}"
        )
        assert (
            dict(zip(cases, [row[0] for row in df.select(expression).collect()]))
            == cases
        )

    return assert_cases


def test_parse_date_requires_valid_iso_date(check):
    malformed = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024",
        "",
        None,
    ]
    check(
        parsing.parse_date("x"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(malformed)},
    )


def test_timestamp_parsing_ignores_session_time_zone(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    check(
        parsing.parse_time("x"),
        {str(dst_gap_time): dst_gap_time, "2024-03-10 24:00:00": None},
    )
    check(
        parsing.parse_iso_time("x"),
        {
            "2024-03-10T02:30:00.5Z": dst_gap_time + timedelta(seconds=0.5),
            "2024-03-10T02:30:00.1234567": None,
            "2024-03-10T02:30:00+01:00": None,
        },
    )


def test_parse_count_requires_ascii_digits_within_int_range(check):
    malformed = ["2147483648", "-1", "+1", "1.0", " 1", "٣"]
    check(parsing.parse_count("x"), {"0" * 20 + "7": 7, **dict.fromkeys(malformed)})


def test_parse_amount_rounds_half_away_from_zero(check):
    malformed = ["-1", ".5", "1e2", "9,99", "99999999.995"]
    cases = {
        "9.995": Decimal("10.00"),
        "5.": Decimal("5.00"),
        **dict.fromkeys(malformed),
    }
    check(parsing.parse_amount("x"), cases)
    check(
        parsing.parse_amount("x", signed=True),
        {"-1.005": Decimal("-1.01"), "--1": None},
    )


def test_rounded_ratio_rounds_the_exact_quotient(spark):
    rng = random.Random(5)
    # The first quotient is just below half a cent; rounding to six places first would round it up.
    pairs = [(99_999_999, 200_000_000), (1, 2), (-1, 2), (1, -2), (10**25 + 1, 2)]
    pairs += [(rng.randint(-9999, 9999), rng.randint(1, 40)) for _ in range(300)]
    rows = [
        {"top": Decimal(cents).scaleb(-2), "bottom": count} for cents, count in pairs
    ]
    df = create_literal_df(spark, rows, "top decimal(38,2), bottom bigint")
    actual = [
        row[0] for row in df.select(numbers.rounded_ratio("top", "bottom")).collect()
    ]
    for value, (cents, count) in zip(actual, pairs, strict=True):
        magnitude = math.floor(abs(Fraction(cents, count)) + Fraction(1, 2))
        assert Fraction(value) * 100 == (magnitude if cents * count > 0 else -magnitude)


def test_division_by_zero_returns_null(check):
    for divide in (numbers.ratio, numbers.rounded_ratio, numbers.percent):
        check(divide("x", "x"), {0: None, None: None}, "bigint")


def test_ratio_returns_identical_doubles_for_equal_quotients(spark):
    rows = [{"total": "0.30", "n": 3}, {"total": "0.10", "n": 1}]
    df = create_literal_df(spark, rows, "total decimal(38,2), n bigint")
    assert df.select(numbers.ratio("total", "n")).distinct().count() == 1


def test_floor_div_is_exact_for_large_and_negative_values(check):
    check(
        numbers.floor_div("x", 10),
        {n: n // 10 for n in (-11, -10, -1, 9, 2**62 + 9)},
        "bigint",
    )


def test_title_case_conversion_and_validation(check):
    cases = {
        "  the LONG night\N{NO-BREAK SPACE}": "The Long Night",
        "o'hara 2nd": "O'Hara 2Nd",
        "夜月night": "夜月Night",
        "ΩΣ": "Ως",
        " ": "",
        None: None,
    }
    check(text.title_case(text.strip("x")), cases)
    validation_cases = {
        "North Isle, Alba": True,
        "Alba ": False,
        "north": False,
        "NOrth": False,
        None: None,
    }
    check(text.is_trimmed_title_case("x"), validation_cases)


def test_list_sorting_word_count_and_number_formatting(check):
    check(
        text.sort_comma_list("x"), {"b, a ,,B": ", B, a, b", " one ": "one", None: None}
    )
    check(text.word_count("x"), {"": 0, " a\tb\N{EM SPACE}c ": 3, None: None})
    check(
        text.compact_number("x"),
        {999: "999", 12_345: "12.3K", 4_500_000: "4.5M"},
        "bigint",
    )


def test_labels_use_first_match_and_treat_null_as_unmatched(check):
    check(
        labels.label_by_lower_bound("x", {"high": 9, "mid": 5}, "low"),
        {9: "high", None: "low"},
        "int",
    )
    check(
        labels.label_by_upper_bound("x", {"low": 5, "mid": 9}),
        {5: "low", 6: "mid", 10: None},
        "int",
    )
    check(
        labels.map_code_to_name("x", {1: "one"}, "other"),
        {1: "one", 2: "other", None: "other"},
        "int",
    )


def test_whole_months_between_counts_only_completed_months(check):
    months = dates.whole_months_between(F.lit(date(2024, 1, 31)), "x")
    check(months, {"2024-02-29": 0, "2024-03-31": 2, "2025-02-01": 12}, "date")


def test_period_start_handles_dst_gap_and_pre_epoch_timestamps(check):
    interval = timedelta(minutes=5)
    cases = {
        "2024-03-10T02:34:59.999": datetime(2024, 3, 10, 2, 30),
        "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 55),
    }
    check(
        dates.period_start(dates.period_number("x", interval), interval),
        cases,
        "timestamp_ntz",
    )


def test_json_values_are_never_coerced(check):
    document = jsonvalues.parse_variant("x")
    invalid_inputs = [
        '{"a": "1"}',
        '{"a": true}',
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1} x',
        None,
    ]
    check(
        jsonvalues.json_number(document, "$.a"),
        {'{"a": 1e2}\n': 100.0, **dict.fromkeys(invalid_inputs)},
    )
    check(jsonvalues.json_integer(document, "$.a"), {'{"a": 1}': 1, '{"a": 1.5}': None})
    check(jsonvalues.json_text(document, "$.a"), {'{"a": "1"}': "1", '{"a": 1}': None})


def test_title_case_preserves_non_letter_characters(check):
    check(text.title_case("x"), {"rocky Ⅱ": "Rocky Ⅱ", "ⅱ ⓐ of IT": "ⅱ ⓐ Of It"})
