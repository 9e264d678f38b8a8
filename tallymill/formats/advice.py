"""Rank file formats against each dataset's requirements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_columns, record
from tallymill.functions.labels import matching_labels

BASE_SCORES = {"csv": 5, "json": 6, "parquet": 8, "avro": 7}

# Points that each format gains or loses when a requirement has the given value.
ADJUSTMENTS = {
    ("data_size", "large"): {"csv": -2, "json": -2, "parquet": 3, "avro": 3},
    ("query_pattern", "analytics"): {"csv": -3, "json": -3, "parquet": 4, "avro": 0},
    ("schema_evolution", "frequent"): {"csv": -1, "json": -1, "parquet": -1, "avro": 3},
    ("human_readable", "required"): {"csv": 2, "json": 2, "parquet": -3, "avro": -3},
    ("storage_cost", "critical"): {"csv": -2, "json": -2, "parquet": 3, "avro": 3},
}


def rank_formats(requirements_df: DataFrame) -> DataFrame:
    """Return one row per `dataset_id` and format, with its `score`, `format_rank` and reasons.

    `requirements_df` has a string column for each requirement in `ADJUSTMENTS`; unlisted values
    do not affect the score. Ties are broken by the order of `BASE_SCORES`.
    Formats are ranked by sorting an array within each row, which avoids a shuffle.
    """
    ranked = F.sort_array(F.array(*map(_score_format, BASE_SCORES)), asc=False)
    id_columns = ["dataset_id", "dataset_name"]
    return requirements_df.select(
        *id_columns, F.posexplode(ranked).alias("ahead", "format")
    ).select(
        *id_columns,
        "format.file_format",
        "format.score",
        (F.col("ahead") + 1).alias("format_rank"),
        (F.col("ahead") == 0).alias("is_recommended"),
        "format.reasons_for",
        "format.reasons_against",
    )


def _score_format(file_format: str) -> Column:
    """Return a format's score and reasons as a struct that sorts by score, then precedence."""
    adjustments = {
        name: F.when(F.col(name) == value, points_by_format[file_format]).otherwise(0)
        for (name, value), points_by_format in ADJUSTMENTS.items()
    }
    return record(
        score=sum_columns(adjustments.values()) + BASE_SCORES[file_format],
        precedence=F.lit(-list(BASE_SCORES).index(file_format)),
        file_format=F.lit(file_format),
        reasons_for=matching_labels(
            {name: points > 0 for name, points in adjustments.items()}
        ),
        reasons_against=matching_labels(
            {name: points < 0 for name, points in adjustments.items()}
        ),
    )
