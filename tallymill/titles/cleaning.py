"""Validation rules, cleaning logic and derived columns for the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import cast_if_matches
from tallymill.functions.text import sort_comma_list, strip, title_case

FIRST_YEAR, CURRENT_YEAR = 1900, 2025
MOVIE, SERIES = "Movie", "TV Show"
ID_PATTERN = "s[0-9]+"
CONTENT_KEY = ("title", "release_year", "content_type")
"""Natural key that identifies a movie or TV show."""


def valid_year(current_year: int = CURRENT_YEAR) -> Column:
    """Return the release year as an integer if it is between 1900 and `current_year`, else null."""
    year = F.col("release_year").try_cast("int")
    return F.when(year.between(FIRST_YEAR, current_year), year)


def parse_movie_minutes() -> Column:
    """Parse a movie duration such as `95 min` into a positive integer; return null otherwise."""
    minutes = cast_if_matches(
        strip(F.replace("duration", F.lit("min"))), "[0-9]{1,9}", "int"
    )
    has_movie_duration = (F.col("content_type") == MOVIE) & F.col("duration").contains(
        "min"
    )
    return F.when(has_movie_duration, F.nullif(minutes, F.lit(0)))


def clean_titles(titles: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Add five derived columns, preserving all input rows and columns. Nulls propagate."""
    year = valid_year(current_year)
    return titles.withColumns(
        {
            "title_cleaned": title_case(strip("title")),
            "country_standardized": sort_comma_list("country"),
            "release_year_validated": year,
            "content_age": current_year - year,
            "duration_minutes": parse_movie_minutes(),
        }
    )
