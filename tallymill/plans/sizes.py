"""Helpers based on the planner's DataFrame size estimates. None of them triggers a Spark job."""

import re

from pyspark.sql import DataFrame, SparkSession

_UNITS = ("", "k", "m", "g", "t", "p")
_MIN_BYTES_PER_TASK = 256 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate in bytes, for which PySpark has no public API."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = _get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return estimated_bytes(df) <= threshold


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition to parallelize expensive parsing when input files are too small to use all cores.

    Large or streaming inputs are returned unchanged to avoid a shuffle.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    cores = spark.sparkContext.defaultParallelism
    scan_tasks = (
        size_bytes // max(1, _get_conf_bytes(spark, "spark.sql.files.openCostInBytes"))
        + 1
    )
    target_tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return df.repartition(target_tasks, unique_key) if target_tasks > scan_tasks else df


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** _UNITS.index(unit)
