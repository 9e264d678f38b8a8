"""Read raw tables, each stored as a Parquet file or directory at `<data_dir>/<table>.parquet`."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import files
from tallymill.sources.schemas import TABLE_SCHEMAS, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a stream that also picks up newly added files.

    By default a micro-batch reads all available files. With `files_per_batch`, files are read in
    modification time order, which must match the arrival order of their rows.
    """
    files.require_path_exists(spark, f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as rules or run metrics.

    Unlike `createDataFrame`, this does not start a Python worker when the result is evaluated.
    """
    rows_json = json.dumps(list(rows), default=str)
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
