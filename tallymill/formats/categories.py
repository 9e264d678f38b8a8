"""Detect low-cardinality string columns and dictionary-encode them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ordering import order_rows
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize
from tallymill.sources.stored import StoredTable


def category_values(df: DataFrame) -> DataFrame:
    """Build a value-to-code mapping for string columns with cardinality below half the row count.

    `category_code` indexes each column's non-null values from 0 in code point order. Counting and
    sorting are distributed regardless of cardinality.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted_df = df.unpivot([], string_columns, "column_name", "category_value")
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("row_count")
    )
    counts_df = materialize(counts_df, "values")
    cardinality = F.count("category_value")
    total = F.sum("row_count")
    ratio = F.when(2 * cardinality < total, cardinality / total).alias(
        "uniqueness_ratio"
    )
    # Small enough to broadcast: one row per column.
    ratios_df = F.broadcast(counts_df.groupBy("column_name").agg(ratio))
    values_df = counts_df.join(ratios_df, "column_name").dropna()
    ordered = order_rows(values_df, ["category_value"], within=["column_name"])
    return ordered.numbered("number").rows.select(
        "column_name",
        "category_value",
        (F.col("number") - 1).alias("category_code"),
        "row_count",
        "uniqueness_ratio",
    )


def encoded(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace categorical strings with their codes from `category_values`, preserving nulls."""
    return _map_category_values(df, mapping_df, "category_value", "category_code")


def decode_categories(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Restore the original strings in a DataFrame produced by `encoded`."""
    return _map_category_values(df, mapping_df, "category_code", "category_value")


def write_encoded_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `category_values` and `encoded` tables, and return the mapping."""
    spark = df.sparkSession
    mapping_df = category_values(df)
    # Partition by column name so that Spark can size each mapping and broadcast the small ones.
    table = StoredTable(
        spark, f"{output_dir}/category_values", partition_by=["column_name"]
    )
    staged_mapping = table.prepare_replacement(mapping_df)
    StoredTable(spark, f"{output_dir}/encoded").replace(
        encoded(df, staged_mapping.rows)
    )
    return staged_mapping.publish().select(*mapping_df.columns)


def _map_category_values(
    df: DataFrame, mapping_df: DataFrame, from_col: str, to_col: str
) -> DataFrame:
    mapped_df = df
    for name in sorted(mapping_df.agg(F.collect_set("column_name")).first()[0]):
        lookup_df = mapping_df.filter(F.col("column_name") == name).select(
            from_col, to_col
        )
        joined_df = skew_join(
            mapped_df, lookup_df.toDF(name, "_translation"), [name], keys_from=df
        )
        mapped_df = joined_df.withColumn(name, F.col("_translation")).drop(
            "_translation"
        )
    return mapped_df
