"""Tests for run logs, scratch space, concurrent actions and tuning reports."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymill.plans import tuning
from tallymill.plans.runlog import LoggedRun, read_run_log, run_timings
from tallymill.plans.scratch import materialize, get_shared_dir, short_lived_scratch
from tallymill.plans.sizes import repartition_if_small
from tallymill.plans.together import run_concurrently
from tallymill.sources import files
from tests.support import collect_sorted_tuples


def test_failed_run_resumes_and_completed_run_restarts(spark, tmp_path):
    calls = []

    def run_job(divisor):
        with LoggedRun(spark, str(tmp_path), "nightly") as run:
            first_result = run.stage(
                "first", lambda: calls.append("first") or {"records": 7}
            )
            run.step("second", lambda: calls.append("second") or 1 / divisor)
        return first_result

    with pytest.raises(ZeroDivisionError):
        run_job(0)
    assert run_job(1) == {"records": 7}
    assert calls == ["first", "second", "second"]
    assert collect_sorted_tuples(
        read_run_log(spark, str(tmp_path)), "entry_no", "stage", "status"
    ) == [
        (1, "first", "SUCCESS"),
        (2, "second", "FAILED"),
        (3, "run", "FAILED"),
        (4, "second", "SUCCESS"),
        (5, "run", "SUCCESS"),
    ]
    run_job(1)
    assert calls[3:] == ["first", "second"]


def test_run_timings_warn_on_low_throughput(spark, tmp_path):
    for run_id, record_count in (("fast", 10**9), ("slow", 0)):
        with LoggedRun(spark, str(tmp_path), run_id) as run:
            run.stage("load", {"records": record_count}.copy)
    timings_df = run_timings(read_run_log(spark, str(tmp_path)))
    assert collect_sorted_tuples(timings_df, "run_id", "slowest_stage", "verdict") == [
        ("fast", "load", "PASSED"),
        ("slow", "load", "PASSED_WITH_WARNINGS"),
    ]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3), "test")
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    before_df = materialize(spark.range(3), "test")
    with short_lived_scratch(spark):
        scratch_files = materialize(spark.range(3), "test").inputFiles()
    after_df = materialize(spark.range(3), "test")
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
    assert before_df.count() == after_df.count() == 3


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_repartition_if_small_skips_tiny_and_huge_inputs(spark):
    tiny_df, medium_df, huge_df = (
        spark.range(size, numPartitions=1) for size in (10, 10**5, 10**12)
    )
    assert (
        repartition_if_small(tiny_df, "id") is tiny_df
        and repartition_if_small(huge_df, "id") is huge_df
    )
    expected = min(3, spark.sparkContext.defaultParallelism)
    assert repartition_if_small(medium_df, "id").rdd.getNumPartitions() == expected


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_predicted_partition_balance_matches_repartition(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 3)
    actual = df.repartition(8, "key").groupBy(F.spark_partition_id()).count().collect()
    predicted = tuning.partition_balance(df, {"by_key": ["key"]}, 8).first()
    assert predicted.used_partitions == len(actual)
    assert (predicted.min_rows, predicted.max_rows) == (
        0,
        max(size for _, size in actual),
    )


def test_benchmark_partitioning_times_every_layout_and_unpersists(spark):
    input_df = spark.range(1000)
    benchmarks_df = tuning.benchmark_partitioning(
        input_df, lambda df: df.groupBy().sum(), [1, 4]
    )
    layouts = collect_sorted_tuples(benchmarks_df, "layout", "partitions")
    assert layouts == [("cached", 1), ("cached", 4), ("uncached", None)]
    assert benchmarks_df.filter("seconds > 0 AND speed_up > 0").count() == 3
    assert not input_df.repartition(4).storageLevel.useMemory
