"""Keyed state that a streaming job persists between micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.sources import files
from tallymill.sources.stored import StoredTable

SNAPSHOT_BATCHES = 20


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains a message that precedes one processed in an earlier batch."""


class KeyedState:
    """State store holding a few rows per key. Each batch writes only the keys it updates.

    Changes are periodically compacted into a snapshot, and directories that this instance wrote
    before the previous snapshot are deleted. This keeps the cost of a batch from growing with
    the number of batches already processed.
    """

    def __init__(self, table: StoredTable, keys: Sequence[str]) -> None:
        self._table = table
        self._keys = list(keys)
        self._written: set[str] = set()

    def read(self, batch_id: int, touched: DataFrame | None = None) -> DataFrame | None:
        """Return the state before `batch_id`, or None if no earlier batch has written any.

        If `touched` is given, return only the rows for its keys.
        """
        state_df = self._table.read_if_present(before=batch_id)
        if state_df is None:
            return None
        if touched is not None:
            state_df = state_df.join(
                touched.select(*self._keys).distinct(), self._keys, "left_semi"
            )
        return self._latest(state_df).drop("batch_id")

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert `rows`, replacing all existing rows for their keys. Replaying a batch is a no-op."""
        if self._table.version() >= batch_id:
            return
        changes = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if batch_id and batch_id % SNAPSHOT_BATCHES == 0:
            self._table.replace(
                self._latest(changes.unionByName(self._table.read())), batch_id
            )
            self._expire()
        else:
            self._table.append(changes, batch_id)
        self._written.add(self._table.folders()[-1])

    def _latest(self, state_df: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch_id"))
        )
        return (
            state_df.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def _expire(self) -> None:
        for folder in self._written.intersection(self._table.superseded()):
            fs, path = files.get_fs_and_path(self._table.spark, folder)
            fs.delete(path, True)
            self._written.remove(folder)
