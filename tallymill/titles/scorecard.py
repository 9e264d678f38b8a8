"""Score the catalogue on four data quality dimensions, grade it, and alert on low scores."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_columns, alias_columns, record
from tallymill.functions.dates import timestamp_ntz_lit
from tallymill.functions.labels import first_match, label_by_lower_bound
from tallymill.functions.numbers import percent
from tallymill.functions.text import has_content, is_trimmed_title_case, matches
from tallymill.operators.profile import duplicate_key_stats
from tallymill.operators.reshape import merge_summaries
from tallymill.quality.gate import FAIL, PASS
from tallymill.sources.stored import StoredTable
from tallymill.titles.cleaning import (
    CURRENT_YEAR,
    ID_PATTERN,
    MOVIE,
    SERIES,
    valid_year,
)
from tallymill.titles.profile import DUPLICATE_CHECK_KEYS


class Standard(NamedTuple):
    """A quality dimension's pass threshold and its weight in the overall score."""

    threshold: int
    weight: float


QUALITY_STANDARDS = {
    "completeness": Standard(80, 0.3),
    "validity": Standard(95, 0.3),
    "uniqueness": Standard(99, 0.25),
    "consistency": Standard(90, 0.15),
}
GRADE_THRESHOLDS = {"EXCELLENT": 90, "GOOD": 80, "ACCEPTABLE": 70}
URGENT_SCORE_THRESHOLD = 50

# Weight of each check within its dimension; unlisted checks default to 1.
CHECK_WEIGHTS = {
    **{f"has_{name}": 3 for name in ("show_id", "title", "content_type")},
    **{
        f"has_{name}": 2
        for name in ("director", "cast_members", "release_year", "rating")
    },
    "distinct_ids": 0.5,
    "distinct_works": 0.3,
    "distinct_titles": 0.2,
}


def build_scorecard(titles: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Return one row per quality dimension plus an 'overall' row, with scores as percentages.

    The `checks` column maps each component of a score to its own percentage.
    """
    row_count = F.count("*")
    checks_by_dimension = {
        "completeness": {
            f"has_{name}": _percent_or_default(F.count(name), row_count)
            for name in titles.columns
        },
        "validity": _validity_checks(current_year),
        "consistency": _consistency_checks(),
    }
    uniqueness_checks = {
        "distinct_ids": _percent_or_default(
            F.col("ids.complete_values"), F.col("rows")
        ),
        "distinct_works": _percent_or_default(F.col("works.values"), F.col("rows")),
        "distinct_titles": _percent_or_default(
            F.col("titles.complete_values"), F.col("rows")
        ),
    }
    pass_rates = [
        rate
        for checks in checks_by_dimension.values()
        for rate in alias_columns(checks)
    ]
    metrics_df = merge_summaries(
        titles.agg(row_count.alias("rows"), *pass_rates),
        duplicate_key_stats(titles, DUPLICATE_CHECK_KEYS),
    )

    weights_by_dimension = {
        dimension: {check: CHECK_WEIGHTS.get(check, 1) for check in checks}
        for dimension, checks in {
            **checks_by_dimension,
            "uniqueness": uniqueness_checks,
        }.items()
    }
    scores_df = metrics_df.withColumns(uniqueness_checks).withColumns(
        {
            dimension: _weighted_mean(weights)
            for dimension, weights in weights_by_dimension.items()
        }
    )
    weights_by_dimension["overall"] = {
        dimension: standard.weight for dimension, standard in QUALITY_STANDARDS.items()
    }
    thresholds = {
        dimension: standard.threshold
        for dimension, standard in QUALITY_STANDARDS.items()
    }
    score_structs = [
        record(
            dimension=F.lit(dimension),
            score=_weighted_mean(weights),
            threshold=F.lit(thresholds.get(dimension)).cast("int"),
            checks=F.map_from_arrays(F.lit(list(weights)), F.array(*weights)),
        )
        for dimension, weights in weights_by_dimension.items()
    ]
    return _with_status_and_alert_level(
        scores_df.select(F.inline(F.array(*score_structs)))
    )


def monitor_quality(
    titles: DataFrame,
    output_dir: str,
    checked_at: datetime,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Append the scorecard to `quality_scores` and its failures to `quality_alerts`, as JSON."""
    spark = titles.sparkSession
    scorecard_df = build_scorecard(titles, current_year).withColumn(
        "checked_at", timestamp_ntz_lit(checked_at)
    )
    scores_df = StoredTable(spark, f"{output_dir}/quality_scores", "json").append(
        scorecard_df
    )
    alerts_df = scores_df.filter(F.col("status") == FAIL).drop("checks", "status")
    StoredTable(spark, f"{output_dir}/quality_alerts", "json").append(alerts_df)
    return scores_df


def _percent_or_default(
    numerator: Column, denominator: Column, default: float = 100.0
) -> Column:
    return F.coalesce(percent(numerator, denominator), F.lit(default))


def _weighted_mean(weights: dict[str, float]) -> Column:
    return sum_columns(F.col(name) * weight for name, weight in weights.items()) / sum(
        weights.values()
    )


def _validity_checks(current_year: int) -> dict[str, Column]:
    """Return validity pass rates over all rows, counting nulls as invalid."""
    conditions = {
        "known_type": F.col("content_type").isin(MOVIE, SERIES),
        "plausible_year": valid_year(current_year).isNotNull(),
        "well_formed_id": matches("show_id", ID_PATTERN),
        "non_blank_title": has_content("title"),
    }
    return {
        name: _percent_or_default(F.count_if(condition), F.count("*"))
        for name, condition in conditions.items()
    }


def _consistency_checks() -> dict[str, Column]:
    """Return format consistency pass rates over non-null values."""

    def pass_rate(condition: Column, default: float = 100.0) -> Column:
        return F.coalesce(F.avg(condition.cast("int")) * 100, F.lit(default))

    def duration_pass_rate(content_type: str, pattern: str) -> Column:
        return pass_rate(
            F.when(
                F.col("content_type") == content_type, F.col("duration").rlike(pattern)
            )
        )

    return {
        "date_format": pass_rate(
            matches("date_added", "[A-Za-z]+ [0-9]{1,2}, [0-9]{4}"), default=0.0
        ),
        "country_format": pass_rate(is_trimmed_title_case("country")),
        "duration_format": (
            duration_pass_rate(MOVIE, "[0-9] min")
            + duration_pass_rate(SERIES, "[0-9] Season")
        )
        / 2,
    }


def _with_status_and_alert_level(scores_df: DataFrame) -> DataFrame:
    # Round so that floating-point error cannot fail a score that is exactly at its threshold.
    score = F.round("score", 10)
    threshold = F.col("threshold")
    grade = label_by_lower_bound(score, GRADE_THRESHOLDS, "NEEDS_IMPROVEMENT")
    status = F.coalesce(
        first_match({PASS: score >= threshold, FAIL: score < threshold}), grade
    )
    severity = first_match({"HIGH": score < URGENT_SCORE_THRESHOLD}, "MEDIUM")
    return scores_df.withColumns(
        {"status": status, "alert_level": F.when(score < threshold, severity)}
    )
