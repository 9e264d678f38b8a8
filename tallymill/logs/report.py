"""Summarize log files: line counts per level, error lines and each file's time range."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.logs.lines import ERROR_MARKER, parse_lines, read_log_files
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize
from tallymill.plans.together import run_concurrently
from tallymill.sources.stored import StoredTable


def level_report(lines: DataFrame) -> DataFrame:
    """Aggregate lines by file and level; lines that do not start an entry have a null level.

    `first_entry` and `last_entry` are the timestamps of the file's first and last entry by line
    number, even if its timestamps are out of order.
    """
    entry_line_no = F.when(F.col("logged_at").isNotNull(), F.col("line_no"))
    level_stats = (
        parse_lines(lines)
        .groupBy("file_name", "level")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("has_error").alias("error_lines"),
            F.min(entry_line_no).alias("first_no"),
            F.max(entry_line_no).alias("last_no"),
            F.min_by("logged_at", entry_line_no).alias("first_time"),
            F.max_by("logged_at", entry_line_no).alias("last_time"),
        )
    )
    level_stats = materialize(level_stats, "log-levels")
    file_stats = level_stats.groupBy("file_name").agg(
        F.sum("line_count").alias("total_lines"),
        F.min_by("first_time", "first_no").alias("first_entry"),
        F.max_by("last_time", "last_no").alias("last_entry"),
    )
    counts = level_stats.select("file_name", "level", "line_count", "error_lines")
    return skew_join(counts, file_stats, ["file_name"])


def run_log_analysis(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `level_report` and `error_lines` tables and return the report."""
    spark = lines.sparkSession
    errors = lines.filter(F.col("line_text").contains(ERROR_MARKER))
    writes = [
        lambda: StoredTable(spark, f"{output_dir}/level_report").replace(
            level_report(lines)
        ),
        partial(StoredTable(spark, f"{output_dir}/error_lines").replace, errors),
    ]
    return run_concurrently(spark, writes)[0]


def analyse_log_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Call `run_log_analysis` on plain-text files. Raises FileNotFoundError for a missing path."""
    return run_log_analysis(read_log_files(spark, path), output_dir)
