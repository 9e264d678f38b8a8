"""Reassemble multi-line log entries and extract those that contain an error."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import collect_sorted_list
from tallymill.functions.numbers import floor_div
from tallymill.logs.lines import parse_lines
from tallymill.plans.scratch import materialize

BLOCK_LINES = 4_000

_TILE_LINES = 64


def extract_error_entries(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return one row, with the full text, for each entry that has 'ERROR' on any line.

    An entry spans from its first line to the next entry or the end of the file. Lines before a
    file's first entry form an entry with a null timestamp and level.

    Matching ranges are computed on line numbers alone and then joined back to the text. This
    avoids sorting the log text, and lines are only collected together to build one output row.
    """
    line_no = F.col("line_no")
    error_ranges = materialize(_error_ranges(lines, block_lines), "error-ranges")
    entry_lines = (
        lines.withColumn("tile", floor_div(line_no, _TILE_LINES))
        .join(error_ranges, ["file_name", "tile"])
        .filter(line_no.between(F.col("first"), F.col("last")))
    )
    line_texts = collect_sorted_list(F.struct(line_no, "line_text"))["line_text"]
    return (
        parse_lines(entry_lines)
        .groupBy("file_name", "entry")
        .agg(
            F.min(line_no).alias("line_no"),
            F.max("logged_at").alias("logged_at"),
            F.max("level").alias("level"),
            F.count("*").alias("line_count"),
            F.array_join(line_texts, "\n").alias("entry_text"),
        )
        .drop("entry")
    )


def _error_ranges(lines: DataFrame, block_lines: int) -> DataFrame:
    """Return the `first` and `last` line number of each error `entry` per `tile` (line bucket).

    Files are partitioned into blocks so that no task processes an entire large file. Each line
    takes its entry's start from its own block, falling back to a value forward-filled from
    earlier blocks using one summary row per block.
    """
    line_no = F.col("line_no")
    markers = parse_lines(lines).select(
        "file_name",
        line_no,
        floor_div(line_no, block_lines).alias("block"),
        F.when(F.col("logged_at").isNotNull(), line_no).alias("start"),
        "has_error",
    )
    running_window = Window.partitionBy("file_name", "block").orderBy(line_no)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranges = (
        markers.withColumn("start", F.max("start").over(running_window))
        .groupBy(
            "file_name", "block", "start", floor_div(line_no, _TILE_LINES).alias("tile")
        )
        .agg(
            F.min(line_no).alias("first"),
            F.max(line_no).alias("last"),
            F.bool_or("has_error").alias("has_error"),
        )
    )
    # Drop entries without an error early, unless they may cross a block boundary.
    last_start = F.max("start").over(Window.partitionBy("file_name", "block"))
    has_error = F.bool_or("has_error").over(
        Window.partitionBy("file_name", "block", "start")
    )
    is_candidate = has_error | F.isnull("start") | (F.col("start") == last_start)
    ranges = materialize(
        ranges.withColumn("matters", is_candidate).filter("matters"), "line-ranges"
    )

    block_window = Window.partitionBy("file_name").orderBy("block")
    prev_start = F.max(F.max("start")).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = ranges.groupBy("file_name", "block").agg(prev_start.alias("carried"))
    # Wrap in a struct so lines before a file's first entry get a non-null join key.
    entry_key = F.struct(F.coalesce("start", "carried").alias("start"))
    entry_ranges = ranges.join(carry_df, ["file_name", "block"]).withColumn(
        "entry", entry_key
    )
    error_keys = (
        entry_ranges.filter("has_error").select("file_name", "entry").distinct()
    )
    error_ranges = entry_ranges.join(error_keys, ["file_name", "entry"], "left_semi")
    return error_ranges.select("file_name", "entry", "tile", "first", "last")
