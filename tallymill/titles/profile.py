"""Profile the catalogue for missing values, invalid values, duplicates and inconsistent formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, record, collect_sorted_list
from tallymill.functions.numbers import percent
from tallymill.functions.text import word_count
from tallymill.operators.profile import duplicate_key_stats, with_duplicate_counts
from tallymill.operators.reshape import merge_summaries
from tallymill.sources.stored import StoredTable
from tallymill.titles.cleaning import (
    CURRENT_YEAR,
    FIRST_YEAR,
    MOVIE,
    SERIES,
    CONTENT_KEY,
)

DUPLICATE_CHECK_KEYS = {"ids": ("show_id",), "titles": ("title",), "works": CONTENT_KEY}
MAX_INVALID_VALUES = 99


def quality_profile(titles: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Return a count `n` per `metric` and `subject`, such as nulls in a column or invalid years.

    Zero counts are included for all metrics except `date_tokens`, which has one row per word count
    observed in `date_added` to reveal mixed date formats.
    """
    content_type = F.col("content_type")
    duration = F.col("duration")
    expected_unit = F.when(content_type == MOVIE, "min").when(
        content_type == SERIES, "Season"
    )
    conditions = {
        **{("missing", name): F.isnull(name) for name in titles.columns},
        ("invalid", "release_year"): ~F.col("release_year").between(
            FIRST_YEAR, current_year
        ),
        ("invalid", "content_type"): content_type.isNull()
        | ~content_type.isin(MOVIE, SERIES),
        ("invalid", "duration"): ~duration.contains(expected_unit),
        ("country_format", "Multiple"): F.col("country").contains(","),
        ("country_format", "Single"): ~F.col("country").contains(","),
    }
    count_exprs = {
        f"{metric}_{subject}": F.count_if(condition)
        for (metric, subject), condition in conditions.items()
    }
    totals_df = merge_summaries(
        titles.agg(F.count("*").alias("rows"), *alias_columns(count_exprs)),
        duplicate_key_stats(titles, DUPLICATE_CHECK_KEYS),
    )
    counts = {
        **dict(zip(conditions, count_exprs)),
        ("duplicate", "show_id"): F.col("rows") - F.col("ids.values"),
        ("duplicate", "content"): "works.copies",
        ("distinct", "show_id"): "ids.complete_values",
        ("distinct", "title"): "titles.complete_values",
        ("rows", "all"): "rows",
    }
    metric_structs = [
        record(metric=F.lit(metric), subject=F.lit(subject), n=count)
        for (metric, subject), count in counts.items()
    ]
    date_formats_df = (
        titles.filter(F.col("date_added").isNotNull())
        .groupBy(word_count("date_added").cast("string").alias("subject"))
        .agg(F.lit("date_tokens").alias("metric"), F.count("*").alias("n"))
    )
    return totals_df.select(F.inline(F.array(*metric_structs))).unionByName(
        date_formats_df
    )


def build_profile_report(profile_df: DataFrame) -> DataFrame:
    """Summarize a `quality_profile` result in a single row with a usability rating."""
    metric, count = F.col("metric"), F.col("n")

    def sum_metric(name: str) -> Column:
        return F.sum(F.when(metric == name, count))

    cell_count = sum_metric("rows") * F.count_if(metric == "missing")
    issue = F.when((metric == "invalid") & (count > 0), F.struct("subject", "n"))
    is_usable = sum_metric("invalid") <= MAX_INVALID_VALUES
    return profile_df.agg(
        sum_metric("rows").alias("total_rows"),
        percent(cell_count - sum_metric("missing"), cell_count).alias(
            "completeness_percent"
        ),
        sum_metric("invalid").alias("invalid_values"),
        collect_sorted_list(issue).alias("validity_issues"),
        F.when(is_usable, "Good").otherwise("Needs Attention").alias("usability"),
    )


def publish_quality_profile(
    titles: DataFrame, output_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Write the `quality_profile` table and the JSON `quality_report`, then return the profile."""
    spark = titles.sparkSession
    table = StoredTable(spark, f"{output_dir}/quality_profile")
    profile_df = table.replace(quality_profile(titles, current_year))
    StoredTable(spark, f"{output_dir}/quality_report", "json").replace(
        build_profile_report(profile_df)
    )
    return profile_df


def find_duplicate_rows(titles: DataFrame) -> DataFrame:
    """Return all rows with a duplicate ID or content key, including the first occurrence."""
    keys = {"id_copies": ["show_id"], "content_copies": CONTENT_KEY}
    counts_df = with_duplicate_counts(titles.select("show_id", *CONTENT_KEY), keys)
    return counts_df.filter(F.greatest(*keys) > 1)
