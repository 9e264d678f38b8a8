"""Data quality gate that scores staged datasets for completeness, uniqueness and validity."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallymill.functions.columns import sum_columns, record
from tallymill.functions.numbers import or_zero, rounded_ratio
from tallymill.operators.reshape import nullify_non_finite, union_with_labels
from tallymill.sources.stored import StoredTable

PASS, FAIL = "PASS", "FAIL"
MEASURED_METRICS = ("completeness", "uniqueness", "validity")
OVERALL_METRIC = "overall_quality"

_SCORE_TYPE = "decimal(10,4)"


@dataclass(frozen=True)
class Thresholds:
    """Minimum passing score for each metric, and the fraction of datasets that must pass."""

    completeness: float = 0.95
    uniqueness: float = 0.99
    validity: float = 0.9
    overall_quality: float = 0.9
    passed_datasets: float = 0.8


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Dataset:
    """A DataFrame to evaluate and the column expected to be its unique key."""

    rows: DataFrame
    key: str


class QualityGateError(RuntimeError):
    """Raised when too few datasets pass their quality checks for the pipeline to continue."""


def evaluate_quality(
    datasets: Mapping[str, Dataset], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return four metric rows per dataset, with pass/fail at metric, dataset and gate level.

    A dataset passes if all three measured metrics pass. Their mean is informational only.
    """
    scores = union_with_labels(
        "dataset", {name: _scores(dataset) for name, dataset in datasets.items()}
    )
    mean_score = _ratio_score(
        sum_columns(F.col(name) for name in MEASURED_METRICS),
        F.lit(len(MEASURED_METRICS)),
    )
    metrics = [
        record(
            metric=F.lit(name),
            metric_value=name,
            threshold=F.lit(getattr(thresholds, name)).cast(_SCORE_TYPE),
        )
        for name in (*MEASURED_METRICS, OVERALL_METRIC)
    ]
    meets_threshold = F.col("metric_value") >= F.col("threshold")
    all_measured_pass = F.bool_and(
        meets_threshold | (F.col("metric") == OVERALL_METRIC)
    )
    pass_rate = F.avg(F.col("dataset_passed").cast("int")).over(Window.partitionBy())
    return (
        scores.withColumn(OVERALL_METRIC, mean_score)
        .select("dataset", F.inline(F.array(*metrics)))
        .withColumn("status", F.when(meets_threshold, PASS).otherwise(FAIL))
        .withColumn(
            "dataset_passed", all_measured_pass.over(Window.partitionBy("dataset"))
        )
        .withColumn("gate_passed", pass_rate >= thresholds.passed_datasets)
    )


def log_quality_results(
    results: DataFrame, log_table: StoredTable, execution_date: date
) -> DataFrame:
    """Append `evaluate_quality` results to the log for the given date and return them as stored."""
    return log_table.append(
        results.withColumn("execution_date", F.lit(execution_date))
    ).drop("execution_date")


def require_passed(results: DataFrame) -> None:
    """Raise QualityGateError listing the failed checks if the gate did not pass."""
    failed_rows = results.filter(
        ~F.col("gate_passed") & (F.col("status") == FAIL)
    ).collect()
    if failed_rows:
        failed_checks = sorted(
            f"{row.dataset} {row.metric} {row.metric_value}" for row in failed_rows
        )
        raise QualityGateError(f"quality gate failed: {', '.join(failed_checks)}")


def summarize_quality_log(log_df: DataFrame, execution_date: date) -> DataFrame:
    """Return the average score and check counts per dataset and metric for one execution date."""
    return (
        log_df.filter(F.col("execution_date") == execution_date)
        .groupBy("dataset", "metric")
        .agg(
            F.avg("metric_value").cast("double").alias("avg_score"),
            F.count_if(F.col("status") == PASS).alias("passed_checks"),
            F.count("*").alias("total_checks"),
        )
    )


def _ratio_score(numerator: Column, denominator: Column) -> Column:
    return or_zero(rounded_ratio(numerator, denominator, places=4)).cast(_SCORE_TYPE)


def _scores(dataset: Dataset) -> DataFrame:
    """Return one row of ratios: non-null values, distinct keys and non-negative numeric values."""
    df = nullify_non_finite(dataset.rows)
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_null_count = sum_columns(F.isnotnull(name).cast("int") for name in df.columns)
    valid_count = sum_columns(
        F.when(F.col(name) >= 0, 1).otherwise(0) for name in numeric_columns
    )
    row_count = F.count("*")
    return df.agg(
        _ratio_score(F.sum(non_null_count), row_count * len(df.columns)).alias(
            "completeness"
        ),
        _ratio_score(F.count_distinct(dataset.key), row_count).alias("uniqueness"),
        _ratio_score(
            F.sum(valid_count) if numeric_columns else row_count,
            row_count * max(len(numeric_columns), 1),
        ).alias("validity"),
    )
