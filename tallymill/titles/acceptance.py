"""Acceptance checks for a catalogue load, covering ingestion, cleaning and business rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.functions.numbers import or_zero, percent
from tallymill.operators.reshape import merge_summaries, add_missing_columns
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.stored import StoredTable
from tallymill.titles.cleaning import CURRENT_YEAR, FIRST_YEAR, MOVIE, clean_titles

BUSINESS_STAGE = "business"
MIN_ROWS = 1_000
MAX_CONTENT_AGE = 150

# Rule name -> (passing count column, checked count column, minimum pass rate in percent).
BUSINESS_RULES = {
    "movies_duration": ("timed_movies", "movies", 80),
    "release_year": ("valid_years", "rows", 95),
    "title_completeness": ("titles", "rows", 100),
    "unique_id": ("distinct_ids", "rows", 100),
}


def evaluate_acceptance_rules(
    titles: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return one row per `stage` and `rule` with a `passed` flag. All rules run even if some fail.

    Business rule results also include their counts, pass rate (in percent) and threshold.
    """
    expected_schema = TABLE_SCHEMAS["media_titles"]
    has_expected_columns = all(name in titles.columns for name in expected_schema)
    raw_titles = add_missing_columns(titles, expected_schema)
    cleaned_titles = clean_titles(raw_titles, current_year)
    year = F.col("release_year_validated")
    counts_df = merge_summaries(
        raw_titles.agg(
            F.count("*").alias("delivered_rows"),
            F.count("title").alias("delivered_titles"),
            F.count("release_year").alias("delivered_years"),
            F.count(F.col("release_year").try_cast("double")).alias("numeric_years"),
        ),
        cleaned_titles.agg(
            F.count("*").alias("rows"),
            F.count("title_cleaned").alias("titles"),
            F.count_if(F.col("content_type") == MOVIE).alias("movies"),
            F.count("duration_minutes").alias("timed_movies"),
            F.count(year).alias("valid_years"),
            F.count_if(~year.between(FIRST_YEAR, current_year)).alias("invalid_years"),
            F.count_if(~F.col("content_age").between(0, MAX_CONTENT_AGE)).alias(
                "invalid_ages"
            ),
        ),
        cleaned_titles.agg(F.count_distinct("show_id").alias("distinct_ids")),
    )
    ingestion_checks = {
        "expected_columns": F.lit(has_expected_columns),
        "enough_rows": F.col("delivered_rows") >= MIN_ROWS,
        "numeric_years": F.col("numeric_years") == F.col("delivered_years"),
    }
    cleaning_checks = {
        "no_rows_lost": F.col("rows") == F.col("delivered_rows"),
        "no_titles_lost": F.col("titles") >= F.col("delivered_titles"),
        "no_invalid_years": F.col("invalid_years") == 0,
        "plausible_ages": F.col("invalid_ages") == 0,
    }
    results = (
        _build_check_results("ingestion", ingestion_checks)
        + _build_check_results("cleaning", cleaning_checks)
        + _build_business_rule_results()
    )
    return counts_df.select(F.inline(F.array(*results))).select(
        "stage", "rule", "rate.*", "passed"
    )


def run_acceptance_checks(
    titles: DataFrame, output_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Write all check results, including failures, to `acceptance_report` as JSON and return them."""
    report_table = StoredTable(
        titles.sparkSession, f"{output_dir}/acceptance_report", "json"
    )
    return report_table.replace(evaluate_acceptance_rules(titles, current_year))


def _build_check_results(stage: str, conditions: Mapping[str, Column]) -> list[Column]:
    return [
        record(stage=F.lit(stage), rule=F.lit(rule), rate=F.lit(None), passed=condition)
        for rule, condition in conditions.items()
    ]


def _build_business_rule_results() -> list[Column]:
    results = []
    for rule, (passing_col, checked_col, threshold) in BUSINESS_RULES.items():
        pass_rate = or_zero(percent(passing_col, checked_col))
        rate_struct = record(
            passing=passing_col,
            checked=checked_col,
            pass_rate=pass_rate,
            threshold=F.lit(threshold),
        )
        passed = pass_rate >= threshold
        results.append(
            record(
                stage=F.lit(BUSINESS_STAGE),
                rule=F.lit(rule),
                rate=rate_struct,
                passed=passed,
            )
        )
    return results
