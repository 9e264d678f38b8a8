"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tallymill-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session can do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{_local_temp_dir().name}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    parent_dir = _scope.get() or f"{get_shared_dir(spark)}/tallymill-{app_id}"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory and delete it when the context exits."""
    scratch_dir = new_scratch_dir(spark, "temporary")
    fs, path = files.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        fs.delete(path, True)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete any scratch data that this thread wrote within the context.

    Intended for steps that persist their results elsewhere, such as a streaming micro-batch.
    """
    with temporary_folder(spark) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to scratch space as Parquet and read it back to avoid recomputation.

    This truncates the lineage like a checkpoint, but later reads still benefit from column pruning
    and row group skipping, and the planner has size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, prefix)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)
