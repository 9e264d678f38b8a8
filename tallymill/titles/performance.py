"""Evaluate the performance of a catalogue load from its run log."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.operators.keyed import last_per_key
from tallymill.plans.runlog import SUCCESS, read_run_log
from tallymill.sources.stored import StoredTable
from tallymill.titles.etl import STAGES

_BYTES_PER_MB = 2**20


@dataclass(frozen=True)
class LoadLimits:
    """Maximum duration, minimum throughput and maximum data volume for an entire load."""

    most_seconds: float = 60
    least_rows_per_second: float = 100
    most_megabytes: float = 500


def report_load_performance(
    spark: SparkSession, output_dir: str, run_id: str, limits: LoadLimits = LoadLimits()
) -> DataFrame:
    """Report per-stage and total duration and throughput for a completed `run_cleaning_etl` run.

    Only the 'total' row includes the slowest and fastest stages, the quality score and whether the
    limits were met. The `load_performance` JSON is overwritten with the report and the limits, even
    if a limit was violated.
    """
    run_log = read_run_log(
        spark, output_dir, figures="text_bytes bigint, quality_score double"
    )
    is_completed_stage = (
        (F.col("run_id") == run_id)
        & (F.col("status") == SUCCESS)
        & F.col("stage").isin(*STAGES)
    )
    # An unpartitioned window is safe here: it only covers the five stage rows.
    megabytes = F.max("figures.text_bytes").over(Window.partitionBy()) / _BYTES_PER_MB
    stages_df = last_per_key(
        run_log.filter(is_completed_stage), ["stage"], "entry_no"
    ).withColumn("mb", megabytes)
    row_count = F.max("records")
    volume_mb = F.max("mb")
    seconds = F.sum("seconds")
    summary_metrics = {
        "avg_stage_seconds": F.avg("seconds"),
        "slowest_stage": F.max_by("name", "seconds"),
        "fastest_stage": F.min_by("name", "seconds"),
        "performance_passed": (seconds <= limits.most_seconds)
        & (row_count / seconds >= limits.least_rows_per_second)
        & (volume_mb <= limits.most_megabytes),
        "quality_score": F.max("figures.quality_score"),
    }
    is_total = F.col("stage") == "total"
    report_df = (
        stages_df.withColumnRenamed("stage", "name")
        .withColumn("stage", F.explode(F.array("name", F.lit("total"))))
        .groupBy("stage")
        .agg(
            row_count.alias("rows_processed"),
            volume_mb.alias("data_volume_mb"),
            seconds.alias("seconds"),
            (row_count / seconds).alias("rows_per_second"),
            (volume_mb / seconds).alias("mb_per_second"),
            *[
                F.when(is_total, metric).alias(name)
                for name, metric in summary_metrics.items()
            ],
        )
    )
    limits_struct = record(
        **{name: F.lit(limit) for name, limit in asdict(limits).items()}
    )
    table = StoredTable(spark, f"{output_dir}/load_performance", "json")
    return table.replace(
        report_df.withColumn("limits", F.when(is_total, limits_struct))
    ).drop("limits")
