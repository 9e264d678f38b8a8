"""Write data profiling reports for raw tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallymill.operators.profile import column_profile, value_counts
from tallymill.plans.together import run_concurrently
from tallymill.sources.stored import StoredTable


def publish_profile(
    df: DataFrame, output_dir: str, categorical_columns: Sequence[str]
) -> DataFrame:
    """Write the `column_profile`, and the `value_counts` of the categorical columns, as JSON.

    Returns the profile, whose `data_type` column also documents the schema.
    """
    spark = df.sparkSession
    reports = {"column_profile": column_profile(df)}
    if categorical_columns:
        reports["value_counts"] = value_counts(df, categorical_columns)
    write_tasks = [
        partial(StoredTable(spark, f"{output_dir}/{name}", "json").replace, report)
        for name, report in reports.items()
    ]
    return run_concurrently(spark, write_tasks)[0]
