"""Operators for adjusting columns and combining DataFrames without joins."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.functions.numbers import finite_or_null
from tallymill.sources.formats import MissingColumnsError
from tallymill.sources.schemas import Columns


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise MissingColumnsError if any of the given columns is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")


def add_missing_columns(df: DataFrame, columns: Columns) -> DataFrame:
    """Add each missing column as nulls of its declared type."""
    missing = {name: dtype for name, dtype in columns.items() if name not in df.columns}
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite_or_null(name) for name in float_cols})


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns that are expensive to compute, such as parsed JSON.

    With `withColumns`, Spark inlines an expression into every downstream filter that references
    its column. A generator blocks that pushdown, so each expression is evaluated once per row.
    """
    other_cols = [name for name in df.columns if name not in columns]
    passthrough_cols = ["*"] if other_cols == df.columns else other_cols
    return df.select(*passthrough_cols, F.inline(F.array(record(**columns))))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a column that labels each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def merge_summaries(*summary_dfs: DataFrame, on: Iterable[str] = ()) -> DataFrame:
    """Merge summaries with different metric columns, each having one row per key or a single row.

    Key matching is null-safe. If a key is missing from a summary, that summary's metrics are null.
    """
    keys = list(on)
    combined_df = union_by_name(summary_dfs)
    metric_cols = [name for name in combined_df.columns if name not in keys]
    return combined_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in metric_cols]
    )
