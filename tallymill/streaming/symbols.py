"""Running metrics per symbol, using Spark's built-in streaming aggregation.

State is one row per symbol, and partial aggregation prevents skew from high-volume symbols.
The last price is determined by arrival order, regardless of event time.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.numbers import MONEY, money_mean, money_sum, or_zero
from tallymill.operators.keyed import last_per_key
from tallymill.operators.reshape import merge_summaries
from tallymill.sources.tables import create_literal_df
from tallymill.streaming.job import BatchAggregator, StreamJob
from tallymill.streaming.ticks import is_large_move, ticks


class SymbolStats(StreamJob):
    """Publish updated statistics for every symbol in a batch."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        stats = (
            ticks(stream)
            .groupBy("symbol")
            .agg(
                F.count("*").alias("updates"),
                money_sum("change_percent").alias("total_change_percent"),
                money_mean("change_percent").alias("avg_change_percent"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                F.max_by("price", "message_id").alias("last_price"),
                F.count_if(is_large_move()).alias("large_moves"),
            )
        )
        return stats.writeStream.outputMode("update").foreachBatch(self._publish)

    def result(self) -> DataFrame:
        """Return the latest statistics for each symbol."""
        return _latest(self.table("symbol_stats").read())

    def growing_tables(self) -> Mapping[str, BatchAggregator]:
        return {"symbol_stats": _latest}

    def _publish(self, updated_stats: DataFrame, _batch_id: int) -> None:
        # A replayed batch must be recomputed to restore Spark's state, so it is not skipped.
        # This writes duplicate rows, which do not affect the latest statistics per symbol.
        self.table("symbol_stats").append(updated_stats)


def _latest(stats: DataFrame) -> DataFrame:
    return last_per_key(stats, ["symbol"], "updates")


class PortfolioValue(StreamJob):
    """Revalue a portfolio after every batch. `holdings` maps symbols to share counts."""

    def __init__(
        self, spark: SparkSession, folder: str, holdings: Mapping[str, int]
    ) -> None:
        super().__init__(spark, folder)
        self.holdings = dict(holdings)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        portfolio_ticks = ticks(
            stream.filter(F.col("message_key").isin(list(self.holdings)))
        )
        prices = portfolio_ticks.groupBy("symbol").agg(
            F.max_by("price", "message_id").alias("last_price")
        )
        return prices.writeStream.outputMode("complete").foreachBatch(self._publish)

    def result(self) -> DataFrame:
        """Return one row per holding. Holdings with no ticks yet are valued at 0."""
        return self.table("valuation").read()

    def _publish(self, prices: DataFrame, _batch_id: int) -> None:
        rows = [
            {"symbol": symbol, "shares": shares}
            for symbol, shares in self.holdings.items()
        ]
        holdings = create_literal_df(
            prices.sparkSession, rows, "symbol string, shares int"
        )
        total = F.sum("position_value").over(Window.partitionBy())
        self.table("valuation").replace(
            merge_summaries(holdings, prices, on=["symbol"])
            .withColumn("last_price", or_zero("last_price"))
            .withColumn(
                "position_value", (F.col("shares") * F.col("last_price")).cast(MONEY)
            )
            .withColumn("portfolio_value", total)
        )
