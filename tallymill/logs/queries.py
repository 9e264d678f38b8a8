"""Log analysis queries over the `log_lines` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.logs.entries import extract_error_entries
from tallymill.logs.patterns import summarize_message_patterns
from tallymill.logs.report import run_log_analysis
from tallymill.plans.scratch import new_scratch_dir
from tallymill.sources.tables import read_table


def log_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and error lines per file and level, with file line totals and time ranges."""
    return run_log_analysis(
        read_table(spark, data_dir, "log_lines"), new_scratch_dir(spark, "logs")
    )


def log_error_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log entries that contain an error, with multi-line entries reassembled."""
    return extract_error_entries(read_table(spark, data_dir, "log_lines"))


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log message patterns with their entry counts, file counts and time ranges."""
    return summarize_message_patterns(read_table(spark, data_dir, "log_lines"))
