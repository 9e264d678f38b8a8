"""Run logging for multi-stage jobs, so that a retry can resume after the completed stages."""

import logging
import time
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from types import TracebackType
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.labels import first_match
from tallymill.sources import files

Metrics = dict[str, Any]
"""JSON-serializable metrics reported by a stage. `records` is its row count."""

RUN_STAGE = "run"
SUCCESS, FAILED = "SUCCESS", "FAILED"

_ENTRY_SCHEMA = (
    "run_id string, entry_no int, stage string, status string, records bigint, "
    "seconds double, error string, logged_at timestamp"
)
_log = logging.getLogger(__name__)


class LoggedRun:
    """Context manager that logs the outcome of a job run and each of its stages.

    A stage that raises is retried up to `retries` times before failing the run. Restarting with
    the same `run_id` skips completed stages, so stages must pass data to each other through
    persisted tables. Once a run has completed, reusing its ID reruns all stages.

    A job may set `status` and `records` for the run's final log entry.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        run_id: str | None = None,
        retries: int = 0,
    ) -> None:
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.status = SUCCESS
        self.records: int | None = None
        self._spark = spark
        self._retries = retries
        self._folder = f"{output_dir}/run_log/{self.run_id}"
        self._started = time.perf_counter()
        entry_paths = files.glob_paths(spark, self._folder, "*.json")
        self._entries = [files.read_json_file(spark, path) for path in entry_paths]

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        status = self.status if error is None else FAILED
        self._append(RUN_STAGE, status, self._started, {"records": self.records}, error)

    def stage(self, name: str, action: Callable[[], Metrics]) -> Metrics:
        """Run a stage and return its metrics, or return its logged metrics if already completed."""
        metrics = self._finished_stages().get(name)
        if metrics is not None:
            _log.info("run %s: %s was already done", self.run_id, name)
            return metrics
        return self._attempt(name, action, self._retries)

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run a stage that reports no metrics."""

        def run_without_metrics() -> Metrics:
            action()
            return {}

        self.stage(name, run_without_metrics)

    def table_stage(self, name: str, write_table: Callable[[], DataFrame]) -> int:
        """Run a stage that writes a table, and return the row count of the resulting DataFrame."""
        return self.stage(name, lambda: {"records": write_table().count()})["records"]

    def _attempt(
        self, name: str, action: Callable[[], Metrics], retries: int
    ) -> Metrics:
        start_time = time.perf_counter()
        try:
            metrics = action()
        except Exception as error:
            self._append(name, FAILED, start_time, {}, error)
            if retries:
                return self._attempt(name, action, retries - 1)
            raise
        self._append(name, SUCCESS, start_time, metrics, None)
        return metrics

    def _finished_stages(self) -> dict[str, Metrics]:
        metrics_by_stage = {}
        for entry in self._entries:
            if entry["error"] is not None:
                continue
            if entry["stage"] == RUN_STAGE:
                metrics_by_stage.clear()
            else:
                metrics_by_stage[entry["stage"]] = entry["figures"]
        return metrics_by_stage

    def _append(
        self,
        stage: str,
        status: str,
        start_time: float,
        figures: Metrics,
        error: BaseException | None,
    ) -> None:
        entry = {
            "run_id": self.run_id,
            "entry_no": len(self._entries) + 1,
            "stage": stage,
            "status": status,
            "records": figures.get("records"),
            "seconds": time.perf_counter() - start_time,
            "error": None if error is None else format_error(error),
            "logged_at": datetime.now(UTC).isoformat(),
            "figures": figures,
        }
        files.write_json_file(
            self._spark, f"{self._folder}/{entry['entry_no']:06d}.json", entry
        )
        self._entries.append(entry)
        _log.info(
            "run %s: %s %s %s", self.run_id, stage, status, entry["error"] or figures
        )


def format_error(error: BaseException) -> str:
    """Format an exception as its type and message, without any JVM stack trace."""
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {message}"


def read_run_log(
    spark: SparkSession, output_dir: str, figures: str | None = None
) -> DataFrame:
    """Read all run log entries in the output directory, including failures.

    `figures` is the DDL schema of additional metrics to read, such as "skipped bigint".
    """
    schema = f"{_ENTRY_SCHEMA}, figures struct<{figures}>" if figures else _ENTRY_SCHEMA
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.json(f"{output_dir}/run_log")


def run_timings(
    log_df: DataFrame, max_seconds: float = 60, min_rows_per_second: float = 100
) -> DataFrame:
    """Return each run's duration, slowest and fastest stages, throughput and `verdict`.

    The verdict is 'FAILED' if a stage failed, or 'PASSED_WITH_WARNINGS' if the run missed the
    duration or throughput threshold.
    """
    stages_df = log_df.filter(F.col("stage") != RUN_STAGE)
    timings_df = stages_df.groupBy("run_id").agg(
        F.count("*").alias("stages"),
        F.count_if(F.col("status") == FAILED).alias("failed_stages"),
        F.sum("seconds").alias("total_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        F.max_by("stage", "seconds").alias("slowest_stage"),
        F.min_by("stage", "seconds").alias("fastest_stage"),
        F.try_divide(F.max("records"), F.sum("seconds")).alias("rows_per_second"),
    )
    exceeds_duration = F.col("total_seconds") > max_seconds
    verdicts = {
        FAILED: F.col("failed_stages") > 0,
        "PASSED_WITH_WARNINGS": exceeds_duration
        | (F.col("rows_per_second") < min_rows_per_second),
    }
    return timings_df.withColumn("verdict", first_match(verdicts, "PASSED"))
