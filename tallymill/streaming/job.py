"""Base classes for streaming jobs that keep a checkpoint and result tables in one directory.

Spark replays interrupted micro-batches. Jobs version each write by batch ID, which makes replays
idempotent, and read their state as it was before that batch. This gives exactly-once results
regardless of batch boundaries or restarts.
"""

import threading
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tallymill.plans.runlog import Metrics, LoggedRun
from tallymill.plans.scratch import short_lived_scratch
from tallymill.sources.stored import StoredTable
from tallymill.streaming.state import KeyedState

BatchAggregator = Callable[[DataFrame], DataFrame]

_LAST_EVENT_TIMEOUT_SECONDS = 120


def keep_all(rows: DataFrame) -> DataFrame:
    """Compact a table that needs no aggregation by rebalancing its rows into well-sized files."""
    return rows.hint("rebalance")


class _ProgressTracker(StreamingQueryListener):
    """Accumulate input rows and duration across batches; a query retains only recent progress."""

    def __init__(self) -> None:
        self._messages = Counter()
        self._milliseconds = Counter()
        self._ended: set[str] = set()
        self._ending = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing, as there is no progress to record yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._messages[str(event.progress.runId)] += event.progress.numInputRows
        self._milliseconds[str(event.progress.runId)] += event.progress.batchDuration

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._ending:
            self._ended.add(str(event.runId))
            self._ending.notify_all()

    def figures(self, run_id: str) -> Metrics:
        """Return a terminated query's metrics. Events are asynchronous, so wait for the last one."""
        with self._ending:
            if not self._ending.wait_for(
                lambda: run_id in self._ended, _LAST_EVENT_TIMEOUT_SECONDS
            ):
                raise TimeoutError(
                    "the stream has caught up, but Spark lost its progress events"
                )
        message_count = self._messages[run_id]
        duration_ms = max(1, self._milliseconds[run_id])
        return {
            "records": message_count,
            "messages_per_second": message_count * 1000 / duration_ms,
        }


class StreamJob(ABC):
    """A restartable streaming query. Use the same `folder`, on shared storage, to resume it.

    The checkpoint and tables must stay in sync, so use a new `folder` to start from scratch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._states: dict[str, KeyedState] = {}

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the input stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far. Safe to call while the job runs."""

    def figures(self) -> Metrics:
        """Return job-specific metrics to add to the run log after catching up."""
        return {}

    def compact(self) -> None:
        """Compact each table's appended batches into a single snapshot to keep reads fast.

        Call this periodically while the job is stopped.
        """
        for name, aggregator in self.growing_tables().items():
            self.table(name).compact(aggregator(self.table(name).read()))

    def growing_tables(self) -> Mapping[str, BatchAggregator]:
        """Map the name of each table that batches append to, to its compaction function."""
        return {}

    def table(self, name: str) -> StoredTable:
        """Return the named table in the job's directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def state(self, name: str, keys: Sequence[str] = ()) -> KeyedState:
        """Return the named state, which persists a few rows per key across batches."""
        return self._states.setdefault(name, KeyedState(self.table(name), keys))

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "30 seconds", or else `availableNow`."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, log message count and throughput, and return the result."""

        def run_query() -> Metrics:
            tracker = _ProgressTracker()
            query_manager = stream_df.sparkSession.streams
            query_manager.addListener(tracker)
            try:
                query = self.start(stream_df)
                query.awaitTermination()
                return {**tracker.figures(query.runId), **self.figures()}
            finally:
                query_manager.removeListener(tracker)

        with LoggedRun(self.spark, self.folder) as run:
            run.records = run.stage("catch_up", run_query)["records"]
        return self.result()


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with the batch DataFrame API via `foreachBatch`.

    Unlike a per-key state function, this can distribute a hot key across many tasks.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch and write its output. Must be idempotent for a given `batch_id`."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                self.process(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_with_cleanup)


class MergeOnReadJob(MicroBatchJob):
    """A job that writes partial aggregates for each batch and merges them on read.

    A watermark would drop late rows, and a streaming aggregation without one keeps every window
    in state indefinitely. Mergeable partial aggregates avoid both problems: the job is stateless.
    """

    table_name: str

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one batch."""

    @abstractmethod
    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        """Merge partial aggregates from several batches, as if computed over a single batch."""

    @abstractmethod
    def present(self, aggregates_df: DataFrame) -> DataFrame:
        """Build the final result from fully merged aggregates."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table(self.table_name).append(self.summarise(batch_df), batch_id)

    def result(self) -> DataFrame:
        table = self.table(self.table_name)
        aggregates_df = table.read()
        return self.present(
            self.merge(aggregates_df) if len(table.folders()) > 1 else aggregates_df
        )

    def growing_tables(self) -> Mapping[str, BatchAggregator]:
        return {self.table_name: self.merge}
