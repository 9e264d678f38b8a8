"""Ingest a price topic into a typed table, and publish quotes to a topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.columns import record
from tallymill.functions.dates import EPOCH, duration, epoch_second, timestamp_ntz_lit
from tallymill.sources.schemas import to_ddl
from tallymill.streaming.job import StreamJob
from tallymill.streaming.ticks import PRICE_TYPE, decode, ticks

EVENT_TYPE = "stock.price.update"

_MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "symbol": "string",
    "received_at": "timestamp_ntz",
    "accepted": "boolean",
}
_TICK_COLUMNS = {
    "event_id": "string",
    "event_time": "timestamp_ntz",
    "price": PRICE_TYPE,
    "change_percent": PRICE_TYPE,
    "market_status": "string",
}
_EVENT_SCHEMA = (
    "eventId string, eventType string, timestamp timestamp_ntz, "
    f"price struct<current: {PRICE_TYPE}, change: {PRICE_TYPE}, changePercent: decimal(18,2)>, "
    "market struct<session: string, status: string>"
)


def messages_from_kafka(records: DataFrame, partitions: int) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema used by the streaming jobs.

    `partitions` must be at least the topic's partition count and must not change. Each key maps
    to one partition, so the IDs preserve arrival order per symbol. There is no ordering across
    partitions, so `Latency`, which needs a total order, requires one partition per job.
    """
    received_at = timestamp_ntz_lit(EPOCH) + duration(
        timedelta(milliseconds=1)
    ) * F.unix_millis("timestamp")
    return records.select(
        (F.col("offset") * partitions + F.col("partition")).alias("message_id"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        received_at.alias("received_at"),
    )


class TickIngest(StreamJob):
    """Append ticks to `messages/accepted=true` and invalid messages to `messages/accepted=false`.

    Both partitions share one file sink, so each payload is parsed once and a batch commits to
    both atomically. Invalid messages keep their raw payload.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_valid = F.col("accepted")
        decoded = decode(stream).select(
            *_MESSAGE_COLUMNS,
            *[F.when(is_valid, F.col(name)).alias(name) for name in _TICK_COLUMNS],
            F.when(~is_valid, F.col("payload")).alias("payload"),
        )
        sink = decoded.writeStream.format("parquet").partitionBy("accepted")
        return sink.option("path", f"{self.folder}/messages")

    def result(self) -> DataFrame:
        """Return one row per message, including both valid and invalid messages."""
        columns = {**_MESSAGE_COLUMNS, **_TICK_COLUMNS, "payload": "string"}
        messages = self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/messages"
        )
        return messages.select(*columns)


def ticks_to_quotes(messages: DataFrame) -> DataFrame:
    """Convert ticks to quotes. `base` is the price before the change, or null if none is reported."""
    base_price = (F.col("price") - F.col("change")).alias("base")
    return ticks(messages).select(
        "message_id", "symbol", "event_time", "price", base_price
    )


def build_price_events(quotes: DataFrame) -> DataFrame:
    """Serialize quotes with a positive base price as topic records with a `key` and JSON `value`."""
    change = F.col("price") - F.col("base")
    event = record(
        eventId=F.concat_ws(
            "-", F.lit("price-update"), "symbol", epoch_second("event_time")
        ),
        eventType=F.lit(EVENT_TYPE),
        timestamp="event_time",
        symbol="symbol",
        price=record(
            current="price",
            change=change,
            changePercent=F.round(F.try_divide(change * 100, "base"), 2),
        ),
        market=record(session=F.lit("regular"), status=F.lit("open")),
    )
    value = F.to_json(event, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return quotes.filter(F.col("base") > 0).select(
        "message_id", F.col("symbol").alias("key"), value.alias("value")
    )


class QuotePublisher(StreamJob):
    """Publish a stream of quotes as keyed JSON events to the `events` directory.

    Other jobs can use that directory as a streaming source. To publish to a message broker,
    write the output of `build_price_events` to the broker's sink.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = build_price_events(stream).writeStream.format("parquet")
        return sink.option("path", f"{self.folder}/events")

    def result(self) -> DataFrame:
        """Read and deserialize the published events as a consumer would."""
        reader = self.spark.read.schema("message_id bigint, key string, value string")
        events = reader.parquet(f"{self.folder}/events")
        price_schema = f"struct<current: {PRICE_TYPE}, change: {PRICE_TYPE}, change_percent: decimal(18,2)>"
        return events.withColumn("event", F.from_json("value", _EVENT_SCHEMA)).select(
            "message_id",
            F.col("key").alias("message_key"),
            F.col("event.eventId").alias("event_id"),
            F.col("event.eventType").alias("event_type"),
            F.col("event.timestamp").alias("event_time"),
            F.col("event.price").cast(price_schema).alias("price"),
            "event.market",
        )
