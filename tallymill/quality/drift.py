"""Detect per-column data drift between a table's recent rows and its baseline rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column, record
from tallymill.functions.numbers import finite_or_null
from tallymill.operators.ordering import order_rows
from tallymill.operators.reshape import merge_summaries, union_by_name
from tallymill.plans.scratch import materialize
from tallymill.sources.tables import create_literal_df

_SIDES = ("baseline", "recent")


def column_drift(
    df: DataFrame,
    is_recent: Column,
    numbers: Sequence[str],
    texts: Sequence[str],
    threshold: float = 0.1,
) -> DataFrame:
    """Return each column's baseline and recent null rates, `distance` and `drifted` flag.

    Rows where `is_recent` is false or null form the baseline. The distance is the Kolmogorov-Smirnov
    statistic for numeric columns and the total variation distance for string columns, or null if
    either side has no values. For string columns, `new_values` counts values seen only in recent
    rows. A column has drifted if its distance or null rate difference exceeds the threshold.

    Value counts for all columns are computed in one scan and then aggregated in parallel.
    """
    counts_df = materialize(_value_counts(df, is_recent, numbers, texts), "drift")
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals_df = counts_df.groupBy("column_name").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in _SIDES],
        *[
            F.sum(F.col(side) * (~has_value).cast("int")).alias(f"{side}_nulls")
            for side in _SIDES
        ],
    )
    # The totals have only one row per column, so they are safe to broadcast.
    values_df = counts_df.filter(has_value).join(F.broadcast(totals_df), "column_name")
    sample_sizes = [F.col(f"{side}_rows") - F.col(f"{side}_nulls") for side in _SIDES]

    ordered = order_rows(
        values_df.dropna(subset="number"), ["number"], within=["column_name"]
    )
    cumulative_df = ordered.running(
        **{f"{side}_so_far": ("sum", side) for side in _SIDES}
    ).rows
    diff, scale = _proportion_difference(
        "baseline_so_far", "recent_so_far", *sample_sizes
    )
    ks_statistic = _safe_divide(F.max(diff), F.max(scale))
    numeric_df = cumulative_df.groupBy("column_name").agg(
        ks_statistic.alias("distance")
    )

    diff, scale = _proportion_difference("baseline", "recent", *sample_sizes)
    string_df = (
        values_df.dropna(subset="text")
        .groupBy("column_name")
        .agg(
            _safe_divide(F.sum(diff), 2 * F.max(scale)).alias("distance"),
            F.count_if(F.col("baseline") == 0).alias("new_values"),
        )
    )

    defaults = [{"column_name": name} for name in numbers]
    defaults += [{"column_name": name, "new_values": 0} for name in texts]
    defaults_df = create_literal_df(
        df.sparkSession, defaults, "column_name string, new_values bigint"
    )
    null_diff = _proportion_difference(
        "baseline_nulls", "recent_nulls", "baseline_rows", "recent_rows"
    )
    has_drifted = F.greatest("distance", _safe_divide(*null_diff)) > threshold
    return merge_summaries(
        defaults_df,
        totals_df,
        union_by_name([numeric_df, string_df]),
        on=["column_name"],
    ).select(
        "column_name",
        _safe_divide("baseline_nulls", "baseline_rows").alias("baseline_null_share"),
        _safe_divide("recent_nulls", "recent_rows").alias("recent_null_share"),
        "distance",
        "new_values",
        has_drifted.eqNullSafe(True).alias("drifted"),
    )


def _value_counts(
    df: DataFrame, is_recent: Column, numbers: Sequence[str], texts: Sequence[str]
) -> DataFrame:
    """Count baseline and recent rows per column and `number` or `text` value, including nulls."""
    null_number = F.lit(None).cast("double")
    null_text = F.lit(None).cast("string")
    cells = [
        record(
            column_name=F.lit(name),
            number=finite_or_null(F.col(name).cast("double")),
            text=null_text,
        )
        for name in numbers
    ]
    cells += [
        record(column_name=F.lit(name), number=null_number, text=name) for name in texts
    ]
    recent_flag = F.col("is_recent")
    return (
        df.select(
            is_recent.eqNullSafe(True).alias("is_recent"), F.inline(F.array(*cells))
        )
        .groupBy("column_name", "number", "text")
        .agg(
            F.count_if(~recent_flag).alias("baseline"),
            F.count_if(recent_flag).alias("recent"),
        )
    )


def _proportion_difference(*counts: ColumnOrName) -> tuple[Column, Column]:
    """Return the exact numerator and denominator of |a / m - b / n| for counts a, b, m and n."""
    a, b, m, n = (as_column(count).cast("decimal(15,0)") for count in counts)
    return F.abs(a * n - b * m), m * n


def _safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
