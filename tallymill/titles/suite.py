"""The catalogue's expectation suite and its validation job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.plans.runlog import LoggedRun
from tallymill.quality.expectations import (
    Expectation,
    expect,
    save_suite,
    validate,
    validation_report,
)
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.stored import StoredTable
from tallymill.titles.cleaning import (
    CURRENT_YEAR,
    FIRST_YEAR,
    ID_PATTERN,
    MOVIE,
    SERIES,
)

# Age ratings for films, television and unrated titles.
AGE_RATINGS = [
    "G",
    "PG",
    "PG-13",
    "R",
    "NC-17",
    "TV-Y",
    "TV-Y7",
    "TV-G",
    "TV-PG",
    "TV-14",
    "TV-MA",
    "NR",
    "UR",
    "NOT RATED",
]

CATALOGUE_SUITE = (
    expect("row_count_between", low=1_000, high=50_000),
    expect("columns_are", columns=list(TABLE_SCHEMAS["media_titles"])),
    expect("unique", "show_id"),
    expect("not_null", "show_id"),
    expect("not_null", "title"),
    expect("not_null", "content_type"),
    expect("not_null", "director", mostly=70),
    expect("not_null", "cast_members", mostly=80),
    expect("not_null", "release_year", mostly=99),
    expect("in_set", "content_type", values=[MOVIE, SERIES]),
    expect("between", "release_year", low=FIRST_YEAR, high=CURRENT_YEAR),
    expect("in_set", "rating", values=AGE_RATINGS, mostly=95),
    expect("matches", "show_id", pattern=ID_PATTERN),
    expect("not_blank", "title"),
    expect("not_null", "duration", mostly=95),
    expect("mean_between", "release_year", low=1990, high=CURRENT_YEAR),
    expect("length_between", "title", low=1, high=200),
)


def check_expectations(
    titles: DataFrame, output_dir: str, suite: Sequence[Expectation] = CATALOGUE_SUITE
) -> DataFrame:
    """Validate the titles against the suite and return each rule's outcome.

    Writes the suite to `suites/<run id>.json`, the outcomes to `expectation_outcomes`, and a
    JSON summary with the details of every failure to `validation_report`.
    """
    spark = titles.sparkSession
    with LoggedRun(spark, output_dir) as run:
        save_suite(spark, suite, f"{output_dir}/suites/{run.run_id}.json")
        outcomes_table = StoredTable(spark, f"{output_dir}/expectation_outcomes")
        outcomes = outcomes_table.replace(validate(titles, suite))
        report_table = StoredTable(spark, f"{output_dir}/validation_report", "json")
        report_table.replace(validation_report(outcomes))
    return outcomes
