"""Benchmark partitioning and caching strategies on a given table."""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, record
from tallymill.sources.tables import create_literal_df

Result = TypeVar("Result")


def timed(action: Callable[[], Result]) -> tuple[Result, float]:
    """Run the action and return its result and the elapsed time in seconds."""
    start_time = time.perf_counter()
    result = action()
    return result, time.perf_counter() - start_time


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row and column by writing to the `noop` sink."""
    df.write.format("noop").mode("append").save()


def partition_balance(
    df: DataFrame, candidates: Mapping[str, Sequence[ColumnOrName]], partitions: int
) -> DataFrame:
    """Measure the skew that `repartition(partitions, *keys)` would produce for each candidate key.

    Rows are counted by their target hash partition, so one scan evaluates all candidates without
    shuffling the input rows. `balance_ratio` is min / max partition size, and `skew_ratio` is
    max / mean.
    """
    assignments = [
        record(
            candidate=F.lit(name), partition=F.pmod(F.hash(*keys), F.lit(partitions))
        )
        for name, keys in candidates.items()
    ]
    used_partitions = F.count("*")
    max_rows = F.max("count")
    avg_rows = F.sum("count") / partitions
    min_rows = F.when(used_partitions == partitions, F.min("count")).otherwise(0)
    return (
        df.select(F.inline(F.array(*assignments)))
        .groupBy("candidate", "partition")
        .count()
        .groupBy("candidate")
        .agg(
            used_partitions.alias("used_partitions"),
            min_rows.alias("min_rows"),
            max_rows.alias("max_rows"),
            avg_rows.alias("avg_rows"),
            (min_rows / max_rows).alias("balance_ratio"),
            (max_rows / avg_rows).alias("skew_ratio"),
        )
    )


def benchmark_partitioning(
    df: DataFrame,
    query: Callable[[DataFrame], DataFrame],
    partition_counts: Sequence[int],
) -> DataFrame:
    """Time a query in `seconds` on the original input and on a cached copy per partition count.

    `setup_seconds` is the time to populate the cache, which must be weighed against the time saved.
    """
    force_evaluation(query(df))
    _, baseline_seconds = timed(lambda: force_evaluation(query(df)))
    trials = [{"layout": "uncached", "setup_seconds": 0.0, "seconds": baseline_seconds}]
    trials += [_benchmark_cached(df, query, count) for count in partition_counts]
    schema = "layout string, partitions int, setup_seconds double, seconds double"
    results_df = create_literal_df(df.sparkSession, trials, schema)
    return results_df.withColumn("speed_up", baseline_seconds / F.col("seconds"))


def _benchmark_cached(
    df: DataFrame, query: Callable[[DataFrame], DataFrame], partitions: int
) -> dict[str, object]:
    cached_df = df.repartition(partitions).persist()
    try:
        _, setup_seconds = timed(cached_df.count)
        _, query_seconds = timed(lambda: force_evaluation(query(cached_df)))
    finally:
        cached_df.unpersist()
    timings = {"setup_seconds": setup_seconds, "seconds": query_seconds}
    return {"layout": "cached", "partitions": partitions, **timings}
