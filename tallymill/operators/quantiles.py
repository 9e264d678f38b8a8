"""Exact and approximate quantiles.

Spark's exact `percentile` buffers all distinct values of a group in a single task's memory. The
exact implementation here uses a distributed sort instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.functions.numbers import finite_or_null
from tallymill.operators.ordering import order_rows
from tallymill.operators.skew import skew_join


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group, with one column per named probability in [0, 1].

    Each quantile is linearly interpolated at the zero-based position probability * (n - 1) in the
    group's sorted non-null values. Groups with no non-null values are omitted.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    ordered = order_rows(counts_df, [value_col], group_cols)
    sizes_df = ordered.rows.groupBy(*group_cols).agg(F.sum("count").alias("_size"))
    ranked_df = ordered.running(_end=("sum", "count")).rows
    ranked_df = skew_join(
        ranked_df, sizes_df, group_cols, nulls_match=True, keys_from=ordered.rows
    )
    start = F.col("_end") - F.col("count")
    end = F.col("_end")

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (start <= position) & (position < end), F.col(value_col).cast("double")
            )
        )

    def compute_quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked_df.groupBy(*group_cols).agg(
        *[
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float,
) -> DataFrame:
    """Return one estimate per column and percentile, using mergeable sketches built in one scan.

    Each estimate is a value from the column, with a rank error of at most `relative_error` * n.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    # Reserve half the error budget for merging sketches across tasks.
    accuracy = round(2 / relative_error)
    sketches = []
    for name in columns:
        value = finite_or_null(F.col(name).cast("double"))
        estimates = F.percentile_approx(value, probabilities, accuracy)
        sketches.append(
            record(column_name=F.lit(name), size=F.count(value), estimates=estimates)
        )
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("at", "percent_point")
        )
        .select(
            "column_name",
            "percent_point",
            F.col("size").alias("value_count"),
            F.get("estimates", "at").alias("estimate"),
        )
    )
