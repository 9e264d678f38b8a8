"""Profile any table: column statistics, value distributions, key skew and duplicate keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, NumericType, StructField

from tallymill.functions.columns import sum_columns, any_of, record
from tallymill.functions.numbers import finite_or_null, or_zero, percent
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.reshape import (
    nullify_non_finite,
    merge_summaries,
    union_by_name,
)
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize


def aggregate_per_column(
    df: DataFrame, build_aggs: Callable[[StructField], Mapping[str, Column]]
) -> DataFrame:
    """Return one row per `column_name` with the aggregates from `build_aggs`, in a single scan."""
    summaries = [
        record(column_name=F.lit(field.name), **build_aggs(field))
        for field in df.schema.fields
    ]
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def null_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the total null count across the given columns."""
    return F.count("*") * len(columns) - sum_columns(F.count(name) for name in columns)


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the `count` of each value (as `number` or `text`) per column, including nulls.

    Values are shuffled in long format, because multiple `count_distinct` calls in one aggregation
    would shuffle a full-width row for each cell. Numbers that could lose precision as doubles are
    also grouped by their string representation.
    """
    cells = []
    for field in df.schema.fields:
        column, null = F.col(field.name), F.lit(None)
        is_numeric = isinstance(field.dataType, NumericType)
        fits_double = is_numeric and not isinstance(
            field.dataType, LongType | DecimalType
        )
        number = column if is_numeric else null
        text = null if fits_double else column
        cells.append(record(number=number.cast("double"), text=text.cast("string")))
    exploded_df = df.select(F.posexplode(F.array(*cells)).alias("column_no", "cell"))
    return exploded_df.groupBy("column_no", "cell.number", "cell.text").count()


def _has_value() -> Column:
    return F.isnotnull("number") | F.isnotnull("text")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null `distinct_count` per `column_name`, or no rows for empty input."""
    counts_df = (
        _value_counts(df)
        .groupBy("column_no")
        .agg(F.count_if(_has_value()).alias("count"))
    )
    column_name = F.get(F.lit(df.columns), "column_no")
    return counts_df.select(column_name, "count").toDF("column_name", "distinct_count")


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's type, null and distinct counts, and numeric stats or string min/max.

    NaN and infinite values are treated as null. All statistics derive from one set of value
    counts. Spark has no weighted variance, so values are first aggregated by frequency, and the
    few resulting partial aggregates per column are then pooled.
    """
    indices_df = df.sparkSession.range(len(df.columns), numPartitions=1)
    zero_counts_df = indices_df.select(F.col("id").cast("int"), F.lit(0)).toDF(
        "column_no", "count"
    )
    frequency = F.col("count")
    size = F.col("size")
    mean = F.col("mean")
    partial_stats_df = (
        union_by_name([_value_counts(nullify_non_finite(df)), zero_counts_df])
        .groupBy("column_no", frequency)
        .agg(
            (F.count_if(~_has_value()) * frequency).alias("nulls"),
            (F.count_if(_has_value()) * frequency).alias("size"),
            F.count_if(_has_value()).alias("distinct"),
            F.avg("number").alias("mean"),
            F.var_pop("number").alias("variance"),
            *[F.min(name).alias(f"min_{name}") for name in ("number", "text")],
            *[F.max(name).alias(f"max_{name}") for name in ("number", "text")],
        )
    )
    window = Window.partitionBy("column_no")
    overall_mean = F.try_divide(
        F.sum(size * mean).over(window), F.sum(size).over(window)
    )
    sum_of_squares = F.sum(
        size * (F.col("variance") + F.pow(mean - F.col("overall_mean"), 2))
    )
    is_text = F.min("min_number").isNull()
    return (
        partial_stats_df.withColumn("overall_mean", overall_mean)
        .groupBy("column_no")
        .agg(
            F.get(F.lit(df.columns), "column_no").alias("column_name"),
            F.get(F.lit([dtype for _, dtype in df.dtypes]), "column_no").alias(
                "data_type"
            ),
            F.sum("nulls").alias("null_count"),
            F.sum(size).alias("value_count"),
            F.sum("distinct").alias("distinct_count"),
            F.max("overall_mean").alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(size) - 1)).alias("stddev_value"),
            F.min("min_number").alias("min_value"),
            F.max("max_number").alias("max_value"),
            F.when(is_text, F.min("min_text")).alias("min_text"),
            F.when(is_text, F.max("max_text")).alias("max_text"),
        )
        .drop("column_no")
    )


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles for each given column."""
    numeric_df = df.select(
        *[finite_or_null(F.col(name).cast("double")).alias(name) for name in columns]
    )
    unpivoted_df = numeric_df.unpivot([], list(columns), "column_name", "value")
    moments_df = unpivoted_df.groupBy("column_name").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    probabilities = {
        "min_value": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "max_value": 1.0,
    }
    quartiles_df = exact_quantiles(
        unpivoted_df, ["column_name"], "value", probabilities
    )
    return merge_summaries(moments_df, quartiles_df, on=["column_name"])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each `value` (cast to string) per given column, including nulls."""
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    unpivoted_df = string_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def key_skew(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return skew statistics and the most frequent value for each key column."""
    count = F.col("row_count")
    sort_key = F.struct(-count, F.isnull("value"), "value")
    min_rows = F.min(count)
    max_rows = F.max(count)
    total = F.sum(count)
    num_keys = F.count("*")
    return (
        value_counts(df, columns)
        .groupBy(F.col("column_name").alias("key_column"))
        .agg(
            num_keys.alias("distinct_keys"),
            min_rows.alias("min_rows"),
            max_rows.alias("max_rows"),
            (total / num_keys).alias("avg_rows"),
            F.min(sort_key)["value"].alias("top_key"),
            (max_rows / total).alias("top_share"),
            (max_rows / (total / num_keys)).alias("skew_ratio"),
            (min_rows / max_rows).alias("balance_ratio"),
        )
    )


def duplicate_key_stats(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return a single row with a struct of duplicate statistics for each named key.

    `values` counts distinct key values, treating nulls as equal. `copies` counts all rows with a
    duplicated key. `complete_values` and `complete_copies` exclude keys that contain a null.
    """
    summary_dfs = []
    for name, columns in keys.items():
        is_complete = ~any_of(F.isnull(column) for column in columns)
        duplicate_count = F.when(F.col("_rows") > 1, F.col("_rows"))
        summary = record(
            values=F.count("*"),
            complete_values=F.count_if(is_complete),
            copies=or_zero(F.sum(duplicate_count)),
            complete_copies=or_zero(F.sum(F.when(is_complete, duplicate_count))),
        )
        counts_df = df.groupBy(*columns).agg(F.count("*").alias("_rows"))
        summary_dfs.append(counts_df.agg(summary.alias(name)))
    return merge_summaries(*summary_dfs)


def with_duplicate_counts(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a column per named key counting the rows with the same key value (null-safe).

    Only duplicated keys are joined back; most tables have few enough of them to broadcast.
    """
    result_df = df
    for name, columns in keys.items():
        duplicates_df = (
            df.groupBy(*columns).agg(F.count("*").alias(name)).filter(F.col(name) > 1)
        )
        duplicates_df = materialize(duplicates_df, "copies")
        result_df = skew_join(
            result_df, duplicates_df, columns, nulls_match=True, keys_from=df
        )
    return result_df.fillna(1, list(keys))


def integer_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram over an integer column's range, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are
    equal, the range is widened by 0.5 on each side. The result is empty without non-null values.
    """
    values_df = df.select(F.col(column).cast("long").alias("value")).dropna()
    minimum, maximum, total = values_df.agg(
        F.min("value"), F.max("value"), F.count("*")
    ).first()
    # Scale the edges by 2 so that bin assignment needs only integer arithmetic.
    margin = int(minimum == maximum)
    low = 2 * (minimum or 0) - margin
    width = 2 * (maximum or 0) + margin - low
    index = F.call_function("div", (F.col("value") * 2 - low) * bins, F.lit(width))
    counts_df = values_df.groupBy(F.least(index, F.lit(bins - 1)).alias("id")).count()
    all_bins_df = df.sparkSession.range(bins if total else 0, numPartitions=1).toDF(
        "id"
    )
    bin_index = F.col("id")
    return merge_summaries(all_bins_df, counts_df, on=["id"]).select(
        (bin_index + 1).cast("int").alias("bin_no"),
        ((bin_index * width + low * bins) / (2 * bins)).alias("lower_edge"),
        (((bin_index + 1) * width + low * bins) / (2 * bins)).alias("upper_edge"),
        or_zero("count").alias("row_count"),
        percent(or_zero("count"), F.lit(total).cast("long")).alias("share_percent"),
    )
