"""Parse JSON responses from the call log. Malformed bodies never fail the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.jsonvalues import (
    allow_duplicate_keys,
    json_at,
    json_object,
    parse_variant,
)
from tallymill.operators.reshape import with_columns_evaluated_once
from tallymill.plans.sizes import repartition_if_small
from tallymill.sources import files
from tallymill.sources.formats import build_file_reader
from tallymill.sources.schemas import TABLE_SCHEMAS, to_ddl


def read_landed_calls(spark: SparkSession, path: str) -> DataFrame:
    """Read calls landed by a client as JSON Lines, using the `api_calls` schema."""
    files.require_path_exists(spark, path)
    return (
        build_file_reader(spark, "json")
        .schema(to_ddl(TABLE_SCHEMAS["api_calls"]))
        .load(path)
    )


def with_document(calls: DataFrame) -> DataFrame:
    """Add a `document` column with the parsed body for successful calls, or null otherwise."""
    body = F.when(F.col("success"), F.col("body"))
    calls = repartition_if_small(allow_duplicate_keys(calls), "call_id")
    return with_columns_evaluated_once(calls, {"document": parse_variant(body)})


def first_value() -> Column:
    """Return the first element of `document` if it is a non-empty array, otherwise `document`."""
    return F.coalesce(json_at("document", "$[0]"), "document")


def with_record(calls: DataFrame) -> DataFrame:
    """Add a `record` column with the response's `first_value` if it is a non-empty JSON object."""
    payload = first_value()
    record = F.when(F.size(json_object(payload)) > 0, payload)
    return with_columns_evaluated_once(with_document(calls), {"record": record})


def filter_successful_calls(calls: DataFrame, endpoint: str) -> DataFrame:
    """Return successful calls to `endpoint` that have a non-null subject."""
    is_endpoint_success = (F.col("endpoint") == endpoint) & F.col("success")
    return calls.filter(is_endpoint_success & F.col("subject").isNotNull())


def call_ordered_struct(*columns: ColumnOrName) -> Column:
    """Wrap `columns` in a struct that sorts in call order, so `max` selects the latest call."""
    return F.struct("called_at", "call_id", *columns)
