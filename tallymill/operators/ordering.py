"""Row numbers, running totals and rolling windows over data too large for a single task.

Spark evaluates each window partition in a single task: the whole table without `partitionBy`, or
a large share of it with a hot key. These operators produce the same results, but split the ordered
rows into bounded blocks and carry only a small amount of state between blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.numbers import floor_div
from tallymill.operators.skew import KeySource, find_hot_keys, skew_join
from tallymill.plans.scratch import materialize
from tallymill.session import get_shuffle_partitions

POSITION = "position"

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

# `monotonically_increasing_id` stores the row offset in these low bits and the partition ID above.
_ROW_BITS = 33
_BLOCKS_PER_PARTITION = 8
_MOVING_BLOCK_ROWS = 3_000

# Aggregate name -> (aggregate function, function that merges the carry with a block-local value).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda carry, value: F.coalesce(carry + value, carry, value)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame with a unique `position` from 1 to `count`, in which each group is contiguous.

    `order_rows` assigns consecutive positions; only `running` tolerates gaps.
    """

    rows: DataFrame
    count: int
    within: tuple[str, ...] = ()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a column transformation, keeping the same ordering."""
        return replace(self, rows=func(self.rows))

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        group_starts = self.rows.groupBy(*self.within).agg(
            F.min(POSITION).alias("_start")
        )
        df = skew_join(self.rows, group_starts, self.within, nulls_match=True)
        row_number = F.col(POSITION) - F.col("_start") + 1
        return replace(self, rows=df.withColumn(name, row_number).drop("_start"))

    def moving(self, preceding: int, columns: WindowColumns) -> Self:
        """Add window columns that look back at most `preceding` rows within the group."""
        return replace(
            self,
            rows=with_rolling_window(
                self.rows, POSITION, preceding, columns, self.within
            ),
        )

    def running(self, **columns: tuple[str, ColumnOrName]) -> Self:
        """Add cumulative aggregates within each group, specified as `name=("sum", value)`.

        Supports `sum`, `min` and `max`, all of which ignore nulls.
        """
        num_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(
            self.rows.sparkSession
        )
        df = self.rows.withColumn(
            "_block", floor_div(POSITION, self.count // num_blocks + 1)
        )
        keys = ["_block", *self.within]
        aggs = {
            name: _RUNNING_AGGREGATES[op][0](value)
            for name, (op, value) in columns.items()
        }

        block_window = Window.partitionBy(*self.within).orderBy("_block")
        prior_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = [
            _RUNNING_AGGREGATES[op][0](name).over(prior_blocks).alias(name)
            for name, (op, _) in columns.items()
        ]
        # At most one carry row per block: only its first group can continue from an earlier block.
        carry_df = (
            df.groupBy(*keys)
            .agg(*[agg.alias(name) for name, agg in aggs.items()])
            .select(
                F.struct(*keys).alias("_carry_to"),
                F.struct(*carry_cols).alias("_carry"),
                F.lag("_block").over(block_window).alias("_carry_from"),
            )
            .filter(F.col("_carry_from").isNotNull())
        )

        running_window = Window.partitionBy(*keys).orderBy(POSITION)
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        joined = df.withColumns(
            {name: agg.over(running_window) for name, agg in aggs.items()}
        ).join(F.broadcast(carry_df), F.struct(*keys) == F.col("_carry_to"), "left")
        combined = {
            name: _RUNNING_AGGREGATES[op][1](F.col("_carry")[name], F.col(name))
            for name, (op, _) in columns.items()
        }
        return replace(
            self, rows=joined.withColumns(combined).drop("_block", *carry_df.columns)
        )


def order_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> OrderedRows:
    """Sort in parallel by `within` and then `order_by`, and assign global row positions.

    Ties are ordered arbitrarily and distributed across tasks like any other rows. The result is
    materialized to scratch space because range boundaries are sampled and could change on
    recomputation. Only per-partition row counts are collected to the driver.
    """
    sort_cols = [*within, *order_by]
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols)
        .select(*df.columns, F.monotonically_increasing_id().alias("_slot"))
    )
    materialized = materialize(sorted_df, "ordered")
    partition_id = F.shiftright("_slot", _ROW_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    start = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    position = start + F.col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    numbered = materialized.withColumn(POSITION, position).drop("_slot")
    return OrderedRows(numbered, sum(row_counts.values()), tuple(within))


def with_row_numbers(
    df: DataFrame, rankings: Mapping[str, Column], key: str
) -> DataFrame:
    """Add a global 1-based row number for each ranking, using a single sort.

    Each ranking sorts ascending by a numeric score and breaks ties by `key`, which must be unique.
    """
    scores = F.posexplode(F.array(*rankings.values())).alias("_ranking", "_score")
    ordered = order_rows(df.select("*", scores), ["_score", key], within=["_ranking"])
    ranking_id = F.col("_ranking").cast("long")
    rank = F.col(POSITION) - ranking_id * (ordered.count // len(rankings))
    rank_cols = [
        F.max(F.when(ranking_id == i, rank)).alias(name)
        for i, name in enumerate(rankings)
    ]
    return ordered.rows.groupBy(*df.columns).agg(*rank_cols)


def with_group_row_number(
    df: DataFrame,
    name: str,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keys_from: KeySource | None = None,
) -> DataFrame:
    """Add a row number within each group, for tables with many small groups and a few hot keys.

    Small groups use a regular window with one shuffle; only hot keys are range-partitioned and
    sorted. See `operators.skew.skew_join` for `keys_from`.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*within).orderBy(*order_by)).cast("long")
    )
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, within)
    if not hot_keys:
        return df.withColumn(name, row_number)
    is_hot = F.xxhash64(*within).isin(list(hot_keys))
    hot_df = (
        order_rows(df.filter(is_hot), order_by, within)
        .numbered(name)
        .rows.drop(POSITION)
    )
    return df.filter(~is_hot).withColumn(name, row_number).unionByName(hot_df)


def with_rolling_window(
    df: DataFrame,
    index_col: str,
    preceding: int,
    columns: WindowColumns,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add window columns that look back at most `preceding` steps of a unique integer index.

    `columns` receives the ordered window spec and defines its own frames. Rows are partitioned
    into blocks by index, and each block's trailing rows are replicated to the next for lookback.
    """
    block_size = max(_MOVING_BLOCK_ROWS, 10 * preceding)
    primary_block = floor_div(index_col, block_size)
    blocks = F.array_distinct(
        F.array(primary_block, floor_div(F.col(index_col) + preceding, block_size))
    )
    window = Window.partitionBy("_block", *within).orderBy(index_col)
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns(dict(columns(window)))
        .filter(F.col("_block") == primary_block)
        .drop("_block")
    )
