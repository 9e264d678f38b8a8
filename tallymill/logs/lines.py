"""Read log files as numbered lines and parse the lines that start an entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import TIME_OF_DAY_PATTERN, DATE_PATTERN
from tallymill.functions.text import NON_SPACE
from tallymill.operators.ordering import order_rows
from tallymill.sources import files

ERROR_MARKER = "ERROR"

_ENTRY_START = rf"\A{DATE_PATTERN} {TIME_OF_DAY_PATTERN} ({NON_SPACE}+)"
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into `file_name`, 1-based `line_no` and `line_text`.

    `file_name` is the full path, since log file names often collide across hosts. Large files are
    split across tasks. Raises FileNotFoundError if the path does not exist.
    """
    files.require_path_exists(spark, path)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    ordered = order_rows(lines, ["split_start", "read_order"], within=["file_name"])
    return ordered.numbered("line_no").rows.select("file_name", "line_no", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `logged_at` and `level` to lines that start an entry, and `has_error` to every line.

    An entry starts with a valid timestamp, a single space and a level (any non-whitespace token).
    `has_error` is true if the line contains 'ERROR' anywhere (case-sensitive).
    """
    text = F.col("line_text")
    level_token = F.col("word")
    logged_at = F.when(
        level_token != "", F.substring(text, 1, _TIME_LENGTH).try_cast("timestamp_ntz")
    )
    return (
        lines.withColumn("word", F.regexp_extract(text, _ENTRY_START, 1))
        .withColumns({"logged_at": logged_at, "has_error": text.contains(ERROR_MARKER)})
        .withColumn("level", F.when(F.col("logged_at").isNotNull(), level_token))
        .drop("word")
    )
