"""ETL job that validates, cleans, scores and exports a raw catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_columns
from tallymill.functions.numbers import or_zero, percent
from tallymill.functions.text import matches
from tallymill.operators.reshape import add_missing_columns
from tallymill.plans.runlog import Metrics, LoggedRun
from tallymill.sources.formats import CsvPath, read_csv_with_header
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.stored import StoredTable
from tallymill.titles.cleaning import CURRENT_YEAR, ID_PATTERN, clean_titles

STAGES = ("ingestion", "validation", "transformation", "quality_assessment", "loading")

_TEXT_COLUMNS = [
    name for name, dtype in TABLE_SCHEMAS["media_titles"].items() if dtype == "string"
]


class EmptyCatalogueError(ValueError):
    """Raised when the input catalogue has no rows."""


def read_catalogue(spark: SparkSession, path: CsvPath) -> DataFrame:
    """Read a catalogue from a CSV with a header row.

    The `show_id` and `title` columns are required; other missing columns are filled with nulls.
    """
    schema = TABLE_SCHEMAS["media_titles"]
    titles = read_csv_with_header(
        spark,
        path,
        schema,
        aliases={"type": "content_type", "cast": "cast_members"},
        required=("show_id", "title"),
    )
    return add_missing_columns(titles, schema)


def compute_output_quality(cleaned_titles: DataFrame) -> DataFrame:
    """Return one row of data quality percentages, with their mean as `quality_score`."""
    row_count = F.count("*")
    non_null_count = sum_columns(
        F.count(name) for name in ("show_id", "title_cleaned", "content_type")
    )
    valid_count = F.count("release_year_validated") + F.count_if(
        matches("show_id", ID_PATTERN)
    )
    return cleaned_titles.agg(
        row_count.alias("records"),
        percent(non_null_count, row_count * 3).alias("completeness"),
        percent(valid_count, row_count * 2).alias("validity"),
        percent(F.count_distinct("show_id"), row_count).alias("uniqueness"),
    ).withColumn("quality_score", F.expr("(completeness + validity + uniqueness) / 3"))


def run_cleaning_etl(
    spark: SparkSession,
    catalogue_path: CsvPath,
    output_dir: str,
    current_year: int = CURRENT_YEAR,
    run_id: str | None = None,
) -> DataFrame:
    """Clean the input catalogue, overwrite the `cleaned_titles` CSV and return its rows.

    If the input is empty or lacks the ID or title column, the job fails and leaves the previous
    export intact. The run log records each stage's status, duration and row count, plus the output
    quality scores. The input CSV is parsed once; later stages use Parquet for parallel reads.
    """
    raw_table = StoredTable(spark, f"{output_dir}/delivered_titles")
    staging_table = StoredTable(spark, f"{output_dir}/staged_titles")
    export_table = StoredTable(spark, f"{output_dir}/cleaned_titles", "csv")

    def ingest() -> Metrics:
        titles = raw_table.replace(read_catalogue(spark, catalogue_path))
        byte_counts = [F.sum(F.octet_length(name)) for name in _TEXT_COLUMNS]
        row_count, text_bytes = titles.agg(
            F.count("*"), sum_columns(map(or_zero, byte_counts))
        ).first()
        return {"records": row_count, "text_bytes": text_bytes}

    def validate() -> Metrics:
        if not (row_count := raw_table.read().count()):
            raise EmptyCatalogueError(f"{catalogue_path} has no rows")
        return {"records": row_count}

    def transform() -> Metrics:
        return {
            "records": staging_table.replace(
                clean_titles(raw_table.read(), current_year)
            ).count()
        }

    def assess_quality() -> Metrics:
        return compute_output_quality(staging_table.read()).first().asDict()

    def load() -> Metrics:
        export_table.replace(staging_table.read())
        return {"records": staging_table.read().count()}

    with LoggedRun(spark, output_dir, run_id) as run:
        for name, stage in zip(
            STAGES, (ingest, validate, transform, assess_quality, load)
        ):
            run.records = run.stage(name, stage)["records"]
    return export_table.read()
