"""Decode price messages into ticks. Supports both streaming and static DataFrames.

A message has a `message_id` in arrival order, the symbol as `message_key`, a JSON `payload` and
a `received_at` timestamp. A resent payload has a new ID and is not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.jsonvalues import (
    allow_duplicate_keys,
    parse_variant,
    parse_json_as,
)
from tallymill.functions.parsing import parse_iso_time
from tallymill.operators.reshape import with_columns_evaluated_once
from tallymill.plans.sizes import repartition_if_small

PRICE_TYPE = "decimal(12,2)"
LARGE_MOVE_PERCENT = 1.5

_NUMBER_LIMIT = 1e8
# Parse numbers as doubles because Spark would also accept the string "1.5" as a decimal.
_PAYLOAD_SCHEMA = (
    "eventId string, timestamp string, "
    "price struct<current: double, change: double, changePercent: double>, "
    "market struct<status: string>, _corrupt_record string"
)


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message into typed columns, with an `accepted` flag marking valid ticks.

    A valid tick has a key, an ISO event time, and a price and percentage change that are JSON
    numbers with absolute value below 10^8. Other fields are optional, and unknown fields are
    ignored. For duplicate JSON keys, the last value is used.
    """
    messages = repartition_if_small(allow_duplicate_keys(messages), "message_id")
    parsed = with_columns_evaluated_once(
        messages, {"event": parse_json_as("payload", _PAYLOAD_SCHEMA)}
    )
    # A type mismatch in a single field also marks the payload as corrupt, so reparse it.
    reparsed_event = F.from_json(F.to_json(parse_variant("payload")), _PAYLOAD_SCHEMA)
    event = F.when(F.isnull("event._corrupt_record"), F.col("event")).otherwise(
        reparsed_event
    )
    events = with_columns_evaluated_once(parsed, {"event": event})
    timestamped_events = with_columns_evaluated_once(
        events, {"event_time": parse_iso_time("event.timestamp")}
    )
    is_valid = (
        F.isnotnull("message_key")
        & F.isnotnull("event_time")
        & (F.abs("event.price.current") < _NUMBER_LIMIT)
        & (F.abs("event.price.changePercent") < _NUMBER_LIMIT)
    )
    return timestamped_events.select(
        "message_id",
        F.col("message_key").alias("symbol"),
        "received_at",
        is_valid.eqNullSafe(True).alias("accepted"),
        F.col("event.eventId").alias("event_id"),
        "event_time",
        _parse_decimal("price.current").alias("price"),
        _parse_decimal("price.change").alias("change"),
        _parse_decimal("price.changePercent").alias("change_percent"),
        F.col("event.market.status").alias("market_status"),
        "payload",
    )


def _parse_decimal(path: str) -> Column:
    """Parse a numeric payload field to two decimal places.

    The rare values that need rounding are reparsed from the JSON to avoid floating-point error.
    """
    value = F.col(f"event.{path}")
    cast_value = value.try_cast(PRICE_TYPE)
    exact_value = F.try_variant_get(parse_variant("payload"), f"$.{path}", PRICE_TYPE)
    return F.coalesce(
        F.when(F.rint(value * 100) / 100 != value, exact_value), cast_value
    )


def ticks(messages: DataFrame) -> DataFrame:
    """Decode messages and return only the valid ticks."""
    return decode(messages).filter("accepted").drop("accepted", "payload")


def is_large_move() -> Column:
    """Return whether a tick's reported price change exceeds 1.5% in either direction."""
    return F.abs("change_percent") > LARGE_MOVE_PERCENT
