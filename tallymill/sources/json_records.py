"""Read UTF-8 JSON records, preserving fields that are not in the declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.jsonvalues import (
    allow_duplicate_keys,
    deduplicate_map_keys,
    parse_json_as,
    parse_variant_map,
)
from tallymill.functions.text import has_content
from tallymill.operators.reshape import with_columns_evaluated_once
from tallymill.sources import files
from tallymill.sources.schemas import Columns, to_ddl

OTHER_FIELDS = "other_fields"


def read_json_records(
    spark: SparkSession,
    path: str,
    columns: Columns,
    is_json_array: bool = False,
    **options: str,
) -> DataFrame:
    """Read the declared columns plus `other_fields`, a VARIANT map of the rest (null if none).

    Files are JSON Lines or, with `is_json_array`, a single array of records with any formatting.
    An array file must fit in one task's memory, while JSON Lines files are read in parallel.
    Duplicate keys keep their last value. Records that are not JSON objects or that violate a
    declared type fail the job. `options` are passed to Spark's JSON parser.
    """
    files.require_path_exists(spark, path)
    raw_df = allow_duplicate_keys(spark.read.text(path, wholetext=is_json_array))
    raw_df = raw_df.filter(has_content("value"))
    if is_json_array:
        elements = _raise_if_null(
            parse_json_as("value", "array<variant>"), f"{path} is no JSON array"
        )
        raw_df = raw_df.select(F.explode(elements)).select(
            F.to_json("col").alias("value")
        )
    all_fields = _raise_if_null(
        parse_variant_map("value"), f"{path} has a record that is no JSON object"
    )
    declared_fields = F.from_json(
        "value", to_ddl(columns), {**options, "mode": "FAILFAST"}
    )
    parsed_df = with_columns_evaluated_once(
        raw_df, {"members": all_fields, "declared": declared_fields}
    )
    other_fields = F.map_filter(
        deduplicate_map_keys("members"), lambda key, _: ~key.isin(*columns)
    )
    return parsed_df.select(
        "declared.*", F.when(F.size(other_fields) > 0, other_fields).alias(OTHER_FIELDS)
    )


def _raise_if_null(value: Column, error_message: str) -> Column:
    return F.coalesce(value, F.raise_error(F.lit(error_message)))
