"""Run each streaming job on a table in the data directory until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.scratch import new_scratch_dir
from tallymill.sources.tables import stream_table
from tallymill.streaming.performance import Latency, Throughput
from tallymill.streaming.recent_ticks import MovingAverage, RiskAlerts
from tallymill.streaming.service_alerts import ServiceAlerts
from tallymill.streaming.symbols import PortfolioValue, SymbolStats
from tallymill.streaming.topics import QuotePublisher, TickIngest, ticks_to_quotes
from tallymill.streaming.windows import PriceSessions, TumblingWindows

HOLDINGS = {"ZQ.A": 100, "ZQ.B": 50, "ZQ.C": 75, "ZQ.D": 120, "ZQ.E": 30}


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "price_ticks")


def stream_tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages, decoding valid ones and quarantining malformed ones."""
    job = TickIngest(spark, new_scratch_dir(spark, "tick-ingest"))
    return job.catch_up(_messages(spark, data_dir)).drop("payload")


def stream_tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the topic's quotes as nested price events and return those events."""
    job = QuotePublisher(spark, new_scratch_dir(spark, "quote-publisher"))
    return job.catch_up(ticks_to_quotes(_messages(spark, data_dir)))


def stream_symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics per symbol."""
    job = SymbolStats(spark, new_scratch_dir(spark, "symbol-stats"))
    return job.catch_up(_messages(spark, data_dir))


def stream_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value a portfolio of five holdings at the latest prices."""
    job = PortfolioValue(spark, new_scratch_dir(spark, "portfolio"), HOLDINGS)
    return job.catch_up(_messages(spark, data_dir))


def stream_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices per symbol in 30-second tumbling event-time windows."""
    job = TumblingWindows(spark, new_scratch_dir(spark, "tumbling-windows"))
    return job.catch_up(_messages(spark, data_dir))


def stream_price_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks with a 15-second inactivity gap."""
    job = PriceSessions(spark, new_scratch_dir(spark, "price-sessions"))
    return job.catch_up(_messages(spark, data_dir))


def stream_last_ten_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and trend over each symbol's last ten ticks."""
    job = MovingAverage(spark, new_scratch_dir(spark, "moving-average"))
    return job.catch_up(_messages(spark, data_dir))


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate throttled alerts for large price moves and high volatility."""
    job = RiskAlerts(spark, new_scratch_dir(spark, "risk-alerts"))
    return job.catch_up(_messages(spark, data_dir))


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per second, with a rolling mean, peak and instability flag."""
    job = Throughput(spark, new_scratch_dir(spark, "throughput"))
    return job.catch_up(_messages(spark, data_dir))


def stream_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean, p95 and maximum latency at every tenth tick."""
    job = Latency(spark, new_scratch_dir(spark, "latency"))
    return job.catch_up(_messages(spark, data_dir))


def stream_api_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for high error rates and slow responses in the API call log."""
    job = ServiceAlerts(spark, new_scratch_dir(spark, "service-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "api_calls"))
