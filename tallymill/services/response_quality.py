"""Score responses on missing and null fields, and detect drops in a service's data quality."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.jsonvalues import json_at, json_object
from tallymill.operators.recent import with_rolling_sums
from tallymill.plans.scratch import materialize
from tallymill.services.responses import with_document

EXPECTED_FIELDS = {
    "case_stats": ("cases", "deaths", "recovered", "active", "country"),
    "country_facts": ("name", "population", "region", "capital"),
    "economy": ("value", "date", "country"),
}
ALERT_WINDOW = timedelta(minutes=10)
MIN_ALERT_CALLS = 5

# Scores are fixed-point integers so that sums are exact. Penalties are rounded down so that
# rounding cannot push a mean that is exactly at the threshold below it.
_MAX_SCORE = 10**16
_ABSENT_PENALTY, _NULL_PENALTY, _LEAST_MEAN = (
    tenths * _MAX_SCORE // 10 for tenths in (3, 2, 8)
)


def response_quality(
    calls: DataFrame, expected_fields: Mapping[str, Sequence[str]] = EXPECTED_FIELDS
) -> DataFrame:
    """Return each call's 0-1 score, its service's 10-minute rolling average and an alert flag.

    A JSON object is penalized 0.3 times the fraction of expected fields missing and 0.2 times the
    fraction of null values. A non-empty array scores 1. Failed calls and empty or malformed bodies
    score 0. The flag is set when the window has at least five calls averaging below 0.8.
    """
    points = F.col("points")
    total_points = F.col("recent_points")
    call_count = F.col("recent_calls")
    scored_calls = materialize(
        _score_responses(calls, expected_fields), "response-scores"
    )
    sum_columns = {
        "recent_points": points.cast("decimal(18,0)"),
        "recent_calls": F.lit(1),
    }
    rolling_totals = with_rolling_sums(
        scored_calls, ["api_name"], "called_at", "call_id", ALERT_WINDOW, sum_columns
    )
    is_low_quality = total_points < call_count.cast("decimal(18,0)") * _LEAST_MEAN
    return rolling_totals.select(
        "call_id",
        "api_name",
        (points / _MAX_SCORE).alias("quality_score"),
        (total_points.cast("double") / call_count / _MAX_SCORE).alias("recent_quality"),
        ((call_count >= MIN_ALERT_CALLS) & is_low_quality).alias("low_quality_alert"),
    )


def _score_responses(
    calls: DataFrame, expected_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    fields_by_service = [
        F.when(F.col("api_name") == service, F.lit(list(fields)))
        for service, fields in expected_fields.items()
    ]
    expected_keys = F.coalesce(*fields_by_service, F.array().cast("array<string>"))
    missing_count = F.size(F.array_except(expected_keys, F.map_keys("members")))
    null_count = F.size(
        F.filter(F.map_values("members"), lambda value: F.is_variant_null(value))
    )
    penalties = [
        F.call_function(
            "div",
            invalid_count.cast("decimal(10,0)") * weight,
            F.greatest(field_count, F.lit(1)),
        )
        for invalid_count, field_count, weight in (
            (missing_count, F.size(expected_keys), _ABSENT_PENALTY),
            (null_count, F.size("members"), _NULL_PENALTY),
        )
    ]
    points = (
        F.when(F.size("members") > 0, _MAX_SCORE - penalties[0] - penalties[1])
        .when(json_at("document", "$[0]").isNotNull(), _MAX_SCORE)
        .otherwise(0)
    )
    with_members = with_document(calls).withColumn("members", json_object("document"))
    return with_members.select(
        "call_id", "api_name", "called_at", points.alias("points")
    )
