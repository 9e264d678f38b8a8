"""Data quality checks on the `media_titles` table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.profile import integer_histogram
from tallymill.plans.scratch import new_scratch_dir
from tallymill.sources.tables import read_table
from tallymill.titles.acceptance import BUSINESS_STAGE, run_acceptance_checks
from tallymill.titles.profile import find_duplicate_rows, publish_quality_profile
from tallymill.titles.scorecard import monitor_quality
from tallymill.titles.suite import check_expectations


def _read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "media_titles")


def titles_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid values, duplicates and mixed formats."""
    return publish_quality_profile(
        _read_titles(spark, data_dir), new_scratch_dir(spark, "titles")
    )


def titles_expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue's 17 expectations and return the result of each."""
    results_df = check_expectations(
        _read_titles(spark, data_dir), new_scratch_dir(spark, "titles")
    )
    return results_df.select("rule_no", "checked", "unexpected", "success")


def titles_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores and alert levels for four data quality dimensions, plus an overall grade."""
    now = datetime.now(UTC).replace(tzinfo=None)
    scores_df = monitor_quality(
        _read_titles(spark, data_dir), new_scratch_dir(spark, "titles"), now
    )
    return scores_df.select("dimension", "score", "threshold", "status", "alert_level")


def titles_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all acceptance checks and return the pass rates of the four business rules."""
    results_df = run_acceptance_checks(
        _read_titles(spark, data_dir), new_scratch_dir(spark, "titles")
    )
    return results_df.filter(F.col("stage") == BUSINESS_STAGE).drop("stage")


def titles_duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate ID or content key."""
    return find_duplicate_rows(_read_titles(spark, data_dir))


def titles_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a release year histogram with 30 equal-width bins and each bin's share of the total."""
    histogram = integer_histogram(
        _read_titles(spark, data_dir), "release_year", bins=30
    )
    return histogram.withColumnRenamed("row_count", "titles")
