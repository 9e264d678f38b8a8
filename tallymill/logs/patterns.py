"""Group log entries by normalized message pattern."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import NON_SPACE, SPACE
from tallymill.logs.lines import parse_lines

# Matches the date, time and level, plus any trailing whitespace.
_ENTRY_PREFIX = rf"\A(?:{NON_SPACE}++ ){{2}}{NON_SPACE}++{SPACE}*+"


def summarize_message_patterns(lines: DataFrame) -> DataFrame:
    """Return the entry count, distinct file count and time range per `level` and `pattern`.

    A pattern is the message on an entry's first line with each digit sequence replaced by `#`.
    A recent `first_seen` indicates a new message.
    """
    pattern = F.regexp_replace(
        F.regexp_replace("line_text", _ENTRY_PREFIX, ""), "[0-9]++", "#"
    )
    return (
        parse_lines(lines)
        .filter(F.col("logged_at").isNotNull())
        .groupBy("level", pattern.alias("pattern"))
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("file_name").alias("files"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
