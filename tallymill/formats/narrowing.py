"""Downcast each column to the smallest type that holds its values without loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallymill.functions.labels import first_match
from tallymill.functions.numbers import or_zero
from tallymill.operators.profile import distinct_counts, aggregate_per_column
from tallymill.operators.reshape import nullify_non_finite, merge_summaries
from tallymill.sources.stored import StoredTable

# Bytes per value, from narrowest to widest.
INTEGER_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
WIDTHS = {**INTEGER_WIDTHS, "float": 4, "double": 8}

CATEGORY = "category"


def narrowing_report(df: DataFrame) -> DataFrame:
    """Report `target_type` and bytes before and after per integer, floating-point or string column.

    String columns with cardinality below half the row count are marked as categorical. They remain
    strings in Spark and are dictionary-encoded by Parquet.
    """
    supported_columns = [
        name for name, dtype in df.dtypes if dtype in WIDTHS or dtype == "string"
    ]
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    summaries = [
        aggregate_per_column(
            nullify_non_finite(df.select(*supported_columns)), _column_stats
        )
    ]
    if string_columns:
        summaries.append(distinct_counts(df.select(*string_columns)))
    width_by_type = F.map_from_arrays(F.lit(list(WIDTHS)), F.lit(list(WIDTHS.values())))
    downcast_bytes = F.col("rows") * F.try_element_at(
        width_by_type, F.col("smallest_type")
    )
    is_categorical = F.col("distinct_count") * 2 < F.col("rows")
    return merge_summaries(*summaries, on=["column_name"]).select(
        "column_name",
        F.when(is_categorical, CATEGORY)
        .otherwise(F.col("smallest_type"))
        .alias("target_type"),
        "min_value",
        "max_value",
        "distinct_count",
        "bytes_before",
        F.coalesce(downcast_bytes, "bytes_before").alias("bytes_after"),
    )


def narrowed(df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Downcast numeric columns to the target types from `narrowing_report`."""
    target_types = report_df.select("column_name", "target_type").collect()
    return df.withColumns(
        {
            name: F.col(name).cast(dtype)
            for name, dtype in target_types
            if dtype in WIDTHS
        }
    )


def write_narrowed_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `narrowing_report` and `narrowed` tables, and return the report."""
    spark = df.sparkSession
    report_df = StoredTable(spark, f"{output_dir}/narrowing_report").replace(
        narrowing_report(df)
    )
    StoredTable(spark, f"{output_dir}/narrowed").replace(narrowed(df, report_df))
    return report_df


def _column_stats(field: StructField) -> dict[str, Column]:
    dtype = field.dataType.simpleString()
    col = F.col(field.name)
    is_string = dtype == "string"
    numeric_col = F.lit(None) if is_string else col
    size_bytes = (
        or_zero(F.sum(F.octet_length(col)))
        if is_string
        else F.count("*") * WIDTHS[dtype]
    )
    return {
        "rows": F.count("*"),
        "smallest_type": (
            F.lit(dtype) if is_string else _smallest_number_type(dtype, col)
        ),
        "min_value": F.min(numeric_col).cast("double"),
        "max_value": F.max(numeric_col).cast("double"),
        "distinct_count": F.lit(0 if is_string else None).cast("long"),
        "bytes_before": size_bytes,
    }


def _smallest_number_type(dtype: str, col: Column) -> Column:
    if dtype not in INTEGER_WIDTHS:
        lossy_count = F.count_if(col.cast("float").cast("double") != col)
        return F.when(lossy_count == 0, "float").otherwise("double")
    min_value = or_zero(F.min(col))
    max_value = or_zero(F.max(col))
    limits = {name: 2 ** (8 * width - 1) for name, width in INTEGER_WIDTHS.items()}
    return first_match(
        {
            name: (min_value >= -limit) & (max_value <= limit - 1)
            for name, limit in limits.items()
        }
    )
