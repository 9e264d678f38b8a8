"""Streaming results do not depend on batch boundaries, restarts, replays or compaction."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallymill.plans.runlog import read_run_log
from tallymill.sources.tables import stream_table
from tallymill.streaming import sql, state
from tallymill.streaming.performance import Latency, Throughput
from tallymill.streaming.recent_ticks import MovingAverage, RiskAlerts
from tallymill.streaming.service_alerts import ServiceAlerts
from tallymill.streaming.state import OutOfOrderError
from tallymill.streaming.symbols import PortfolioValue, SymbolStats
from tallymill.streaming.ticks import decode
from tallymill.streaming.topics import (
    QuotePublisher,
    TickIngest,
    messages_from_kafka,
)
from tallymill.streaming.windows import (
    PriceSessions,
    TumblingWindows,
    aggregate_windows_with_watermark,
)
from tests.support import table, collect_sorted_tuples

EXPECTED_SQL_BY_JOB = {
    TickIngest: sql.STREAM_TICK_INGEST,
    QuotePublisher: sql.STREAM_TICK_PUBLISH,
    SymbolStats: sql.STREAM_SYMBOL_STATS,
    PortfolioValue: sql.STREAM_PORTFOLIO_VALUE,
    TumblingWindows: sql.STREAM_TUMBLING_WINDOWS,
    PriceSessions: sql.STREAM_PRICE_SESSIONS,
    MovingAverage: sql.STREAM_LAST_TEN_AVERAGE,
    RiskAlerts: sql.STREAM_RISK_ALERTS,
    Throughput: sql.STREAM_THROUGHPUT,
    Latency: sql.STREAM_LATENCY,
    ServiceAlerts: sql.STREAM_API_ALERTS,
}


def make_message(message_id, price, event_time="10:00:00"):
    price_json = f'{{"current": {price}, "changePercent": 0}}'
    payload = f'{{"timestamp": "2025-06-26T{event_time}", "price": {price_json}}}'
    return {"message_id": message_id, "message_key": "A", "payload": payload}


def test_running_job_publishes_after_every_batch(spark, tmp_path):
    source_path = str(tmp_path / "price_ticks.parquet")
    table(spark, "price_ticks", [make_message(1, 10)]).write.parquet(source_path)
    job = PortfolioValue(spark, str(tmp_path / "job"), {"A": 3, "B": 5})
    query = job.start(
        stream_table(spark, str(tmp_path), "price_ticks", 1), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(job.result(), "symbol", "position_value") == [
            ("A", 30),
            ("B", 0),
        ]
        table(spark, "price_ticks", [make_message(2, 11)]).write.mode("append").parquet(
            source_path
        )
        query.processAllAvailable()
        assert collect_sorted_tuples(job.result(), "portfolio_value") == [(33,), (33,)]
    finally:
        query.stop()


def test_catch_up_logs_message_count_and_totals(spark, tmp_path):
    rows = [
        {**make_message(i, 1), "received_at": datetime(2025, 6, 26)} for i in range(3)
    ]
    table(spark, "price_ticks", rows).write.parquet(
        str(tmp_path / "price_ticks.parquet")
    )
    job = Throughput(spark, str(tmp_path / "job"))
    job.catch_up(stream_table(spark, str(tmp_path), "price_ticks"))
    assert ("catch_up", 3) in collect_sorted_tuples(
        read_run_log(spark, job.folder), "stage", "records"
    )
    assert job.figures() == {
        "total_messages": 3,
        "total_bytes": 3 * len(rows[0]["payload"]),
    }


def test_catch_up_counts_batches_beyond_recent_progress_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    messages_df = table(session, "price_ticks", [make_message(i, 1) for i in range(5)])
    messages_df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "price_ticks.parquet")
    )
    job = TickIngest(session, str(tmp_path / "job"))
    job.catch_up(stream_table(session, str(tmp_path), "price_ticks", files_per_batch=1))
    assert ("catch_up", 5) in collect_sorted_tuples(
        read_run_log(spark, job.folder), "stage", "records"
    )


@pytest.mark.parametrize("job_class", [MovingAverage, RiskAlerts, Latency])
def test_out_of_order_batch_is_rejected_before_any_write(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path))
    job.process(
        table(spark, "price_ticks", [make_message(i, 1) for i in range(7, 13)]), 0
    )
    with pytest.raises(OutOfOrderError, match="came after 12"):
        job.process(
            table(spark, "price_ticks", [make_message(i, 1) for i in range(7)]), 1
        )
    assert not list(tmp_path.glob("*/0000000001-*"))


def test_batch_writes_only_updated_symbols_and_old_state_expires(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "SNAPSHOT_BATCHES", 2)
    job = MovingAverage(spark, str(tmp_path))
    idle_rows = [{**make_message(i, 3), "message_key": "idle"} for i in range(4)]
    for batch_id, rows in enumerate(
        [idle_rows, *([make_message(10 + i, 1)] for i in range(4))]
    ):
        job.process(table(spark, "price_ticks", rows), batch_id)
    job.process(
        table(spark, "price_ticks", [{**make_message(20, 8), "message_key": "idle"}]), 5
    )
    assert collect_sorted_tuples(job.result(), "symbol", "moving_avg") == [
        ("idle", 4.0)
    ]
    assert set(
        collect_sorted_tuples(job.table("recent_ticks").read_latest_write(), "symbol")
    ) == {("idle",)}
    assert sorted(int(path.name[:10]) for path in tmp_path.glob("recent_ticks/0*")) == [
        2,
        3,
        4,
        5,
    ]


def test_alerts_stay_throttled_with_out_of_order_timestamps(spark, tmp_path):
    def make_price_changes_df(*id_minute_pairs):
        payload = make_message(0, 1)["payload"].replace('Percent": 0', 'Percent": 2')
        rows = [
            {
                **make_message(message_id, 1),
                "payload": payload,
                "received_at": f"2025-06-26T10:0{minute}:00",
            }
            for message_id, minute in id_minute_pairs
        ]
        return table(spark, "price_ticks", rows)

    job = RiskAlerts(spark, str(tmp_path))
    job.process(make_price_changes_df((1, 1), (2, 3)), 0)
    job.process(make_price_changes_df((3, 1), (4, 2), (5, 3), (6, 4)), 1)
    assert collect_sorted_tuples(job.result(), "message_id") == [(1,), (2,), (4,), (6,)]


def test_closed_windows_are_emitted_once_the_watermark_has_passed(spark, tmp_path):
    rows = [
        make_message(1, 10),
        make_message(2, 14, "10:00:29.999999"),
        make_message(3, 99, "10:01:30"),
    ]
    table(spark, "price_ticks", rows).write.parquet(
        str(tmp_path / "price_ticks.parquet")
    )
    messages_df = stream_table(spark, str(tmp_path), "price_ticks")
    writer = aggregate_windows_with_watermark(
        messages_df, timedelta(minutes=1)
    ).writeStream.trigger(availableNow=True)
    output_path = str(tmp_path / "windows")
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    emitted = collect_sorted_tuples(
        spark.read.parquet(output_path), "window_end", "avg_price", "volatility"
    )
    assert emitted == [(datetime(2025, 6, 26, 10, 0, 30), 12, 4)]


def test_late_tick_merges_two_sessions(spark, tmp_path):
    job = PriceSessions(spark, str(tmp_path))
    job.process(
        table(
            spark, "price_ticks", [make_message(1, 10), make_message(2, 15, "10:00:30")]
        ),
        0,
    )
    assert job.result().count() == 2
    job.process(table(spark, "price_ticks", [make_message(3, 99, "10:00:15")]), 1)
    assert collect_sorted_tuples(
        job.result(), "duration_seconds", "updates", "change_percent"
    ) == [(30, 3, 50)]


def test_late_call_retracts_alert(spark, tmp_path):
    def make_calls_df(*seconds):
        rows = [
            {
                "call_id": second,
                "api_name": "a",
                "called_at": f"2025-06-30T10:00:{second}",
                "success": second < 59,
            }
            for second in seconds
        ]
        return table(spark, "api_calls", rows)

    job = ServiceAlerts(spark, str(tmp_path))
    job.process(make_calls_df(*range(51, 60)), 0)
    assert collect_sorted_tuples(job.result(), "call_id", "alert_type") == [
        (59, "error_rate")
    ]
    job.process(make_calls_df(10), 1)
    assert job.result().isEmpty()
    assert job.table("metrics_log").read().count() == 10


def test_decode_rounds_exact_decimal_prices_and_rejects_malformed_json(spark):
    # The last three payloads are synthetic: a valid price followed by invalid JSON.
    prices = [
        "1.005",
        "1.00499999999999999999",
        "1e2",
        '1, "x": tru',
        '1, "change": NaN',
        "01",
    ]
    decoded_df = decode(
        table(spark, "price_ticks", [make_message(*args) for args in enumerate(prices)])
    )
    accepted = collect_sorted_tuples(
        decoded_df.filter("accepted"), "message_id", "price"
    )
    actual = [(message_id, str(price)) for message_id, price in accepted]
    assert actual == [(0, "1.01"), (1, "1.00"), (2, "100.00")]


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    kafka_df = spark.range(1).selectExpr(
        "binary('A') AS key",
        "binary('{}') AS value",
        "2 AS partition",
        "10L AS offset",
        "timestamp'2024-11-03 06:30:00Z' AS timestamp",
    )
    messages_df = messages_from_kafka(kafka_df, partitions=4)
    assert collect_sorted_tuples(messages_df) == [
        (42, "A", "{}", datetime(2024, 11, 3, 6, 30))
    ]
