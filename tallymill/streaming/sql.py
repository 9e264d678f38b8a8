"""DuckDB reference queries over full tables, used to test the streaming jobs' final results."""

from tallymill.functions.sql import (
    TIME_OF_DAY_PATTERN,
    DATE,
    finite_or_null,
    round_quotient,
    cast_if_matches,
)

_EVENT_TIME = cast_if_matches(
    "(doc ->> 'timestamp')",
    rf"{DATE}T{TIME_OF_DAY_PATTERN}(\.[0-9]{{1,6}})?Z?",
    "TIMESTAMP",
)


def _json_decimal_sql(path: str, limit: str = "1e8") -> str:
    text = f"(doc ->> '{path}')"
    is_number = f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    is_in_range = f"abs(try_cast({text} AS DOUBLE)) < {limit}"
    return f"if({is_number} AND {is_in_range}, try_cast({text} AS DECIMAL(12,2)), NULL)"


_WITH_TICKS = f"""
WITH decoded AS (
    SELECT message_id, message_key AS symbol, received_at, doc, {_EVENT_TIME} AS event_time,
           {_json_decimal_sql("$.price.current")} AS price, {_json_decimal_sql("$.price.change", "1e10")} AS change,
           {_json_decimal_sql("$.price.changePercent")} AS change_percent
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM price_ticks)),
ticks AS (
    SELECT * FROM decoded
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND price + change_percent IS NOT NULL)
"""
_LAST_TEN_WINDOW = (
    "WINDOW last_ten AS (PARTITION BY symbol ORDER BY message_id ROWS 9 PRECEDING)"
)

STREAM_TICK_INGEST = f"""{_WITH_TICKS}
SELECT message_id, message_key AS symbol, price_ticks.received_at, price IS NOT NULL AS accepted,
       doc ->> 'eventId' AS event_id, event_time, price, change_percent,
       doc ->> '$.market.status' AS market_status
FROM price_ticks LEFT JOIN ticks USING (message_id)
"""

STREAM_TICK_PUBLISH = f"""{_WITH_TICKS}
SELECT message_id, symbol AS message_key,
       'price-update-' || symbol || '-' || floor(epoch(event_time))::BIGINT AS event_id,
       'stock.price.update' AS event_type, event_time,
       struct_pack("current" := price, change,
                   change_percent := {round_quotient("change * 100", "price - change")}) AS price,
       struct_pack(session := 'regular', status := 'open') AS market
FROM ticks WHERE ticks.price > change
"""

STREAM_SYMBOL_STATS = f"""{_WITH_TICKS}
SELECT symbol, count(*) AS updates, sum(change_percent) AS total_change_percent,
       avg(change_percent) AS avg_change_percent, min(price) AS min_price, max(price) AS max_price,
       arg_max(price, message_id) AS last_price,
       count(*) FILTER (change_percent NOT BETWEEN -1.5 AND 1.5) AS large_moves
FROM ticks GROUP BY ALL
"""

STREAM_PORTFOLIO_VALUE = f"""{_WITH_TICKS},
holdings(symbol, shares) AS (
    VALUES ('ZQ.A', 100), ('ZQ.B', 50), ('ZQ.C', 75), ('ZQ.D', 120), ('ZQ.E', 30))
SELECT *, shares * last_price AS position_value,
       sum(shares * last_price) OVER () AS portfolio_value
FROM (SELECT symbol, shares, coalesce(arg_max(price, message_id), 0) AS last_price
      FROM holdings LEFT JOIN ticks USING (symbol) GROUP BY ALL)
"""

STREAM_TUMBLING_WINDOWS = f"""{_WITH_TICKS}
SELECT symbol, window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS updates,
       avg(price) AS avg_price, max(price) - min(price) AS volatility,
       avg(change_percent) AS avg_change_percent
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start FROM ticks)
GROUP BY ALL
"""

STREAM_PRICE_SESSIONS = f"""{_WITH_TICKS},
paused AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER by_time + INTERVAL 15 SECOND, true)
               AS starts
    FROM ticks WINDOW by_time AS (PARTITION BY symbol ORDER BY event_time, message_id)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY event_time, message_id) AS number
    FROM paused)
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end,
       date_diff('microsecond', session_start, session_end) / 1e6 AS duration_seconds,
       count(*) AS updates, min(price) AS min_price, max(price) AS max_price,
       (last(price ORDER BY event_time, message_id)
        - first(price ORDER BY event_time, message_id))::DOUBLE * 100
           / nullif(first(price ORDER BY event_time, message_id), 0) AS change_percent
FROM numbered GROUP BY symbol, number
"""

STREAM_LAST_TEN_AVERAGE = f"""{_WITH_TICKS}
SELECT message_id, symbol, price, count(*) OVER last_ten AS window_size,
       avg(price) OVER last_ten AS moving_avg,
       if(price > lag(price) OVER last_ten, 'UP', 'DOWN') AS trend
FROM ticks {_LAST_TEN_WINDOW} QUALIFY window_size >= 5
"""

STREAM_RISK_ALERTS = f"""{_WITH_TICKS},
recent AS (
    SELECT *, count(*) OVER last_ten AS n, sum(price) OVER last_ten AS total,
           max(price) OVER last_ten - min(price) OVER last_ten AS spread
    FROM ticks {_LAST_TEN_WINDOW}),
raised AS (
    SELECT *, 'large_move' AS alert_type, change_percent::DOUBLE AS measure,
           time_bucket(INTERVAL 1 MINUTE, received_at) AS period
    FROM recent WHERE abs(change_percent) > 1.5
    UNION ALL
    SELECT *, 'volatility', spread::DOUBLE * n * 100 / total,
           time_bucket(INTERVAL 5 MINUTE, received_at)
    FROM recent WHERE n >= 5 AND total > 0 AND spread * n * 100 > total * 3)
SELECT message_id, alert_type, symbol, received_at, measure FROM raised
QUALIFY row_number() OVER (PARTITION BY symbol, alert_type, period ORDER BY message_id) = 1
"""

STREAM_THROUGHPUT = """
SELECT *, sum(messages) OVER last_60 / 60 AS avg_rate, max(messages) OVER last_60 AS peak_rate,
       max(messages) OVER last_10 - if(count(*) OVER last_10 < 10, 0, min(messages) OVER last_10)
           > 10 AS unstable
FROM (SELECT date_trunc('second', received_at) AS second_start, count(*) AS messages,
             coalesce(sum(strlen(payload)), 0)::BIGINT AS bytes
      FROM price_ticks GROUP BY ALL)
WINDOW last_60 AS (ORDER BY second_start RANGE INTERVAL 59 SECOND PRECEDING),
       last_10 AS (ORDER BY second_start RANGE INTERVAL 9 SECOND PRECEDING)
"""

STREAM_LATENCY = f"""{_WITH_TICKS},
recent AS (
    SELECT message_id, list(delay) OVER (ORDER BY message_id ROWS 99 PRECEDING) AS delays,
           max(delay) OVER (ORDER BY message_id ROWS 9 PRECEDING) AS slowest
    FROM (SELECT *, date_diff('microsecond', event_time, received_at) / 1000 AS delay FROM ticks)
    QUALIFY row_number() OVER (ORDER BY message_id) % 10 = 0)
SELECT message_id, len(delays) AS samples, list_avg(delays) AS avg_latency_ms,
       list_sort(delays)[samples * 95 // 100 + 1] AS p95_latency_ms,
       list_max(delays) AS max_latency_ms,
       CASE WHEN slowest > 1000 THEN 'high' WHEN slowest > 100 THEN 'moderate' ELSE 'low' END
           AS latency_class
FROM recent
"""

STREAM_API_ALERTS = f"""
WITH windows AS (
    SELECT this.call_id, this.api_name, this.called_at, count(*) AS window_calls,
           count(*) FILTER (NOT other.success) AS failures,
           avg({finite_or_null("other.response_time")}) AS mean_time
    FROM api_calls AS this JOIN api_calls AS other
      ON other.api_name = this.api_name AND other.called_at > this.called_at - INTERVAL 10 MINUTE
     AND (other.called_at, other.call_id) <= (this.called_at, this.call_id)
    GROUP BY ALL HAVING window_calls >= 5)
SELECT call_id, 'error_rate' AS alert_type, api_name, called_at, window_calls,
       failures / window_calls AS measure
FROM windows WHERE failures * 10 > window_calls
UNION ALL
SELECT call_id, 'slow_response', api_name, called_at, window_calls, mean_time
FROM windows WHERE mean_time > 5
"""
