"""Deduplication and upsert operators for tables with one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` per key. `order_by` must be unique within a key.

    Partial aggregation shuffles only one row per key and task, regardless of skew, and columns
    that are unused downstream are pruned from the scan.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` per key; see `first_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def upsert(
    existing: DataFrame | None, updates: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Merge `updates` into `existing`, inserting new keys and replacing matching rows.

    An update overwrites every column, even with nulls, except for the `keep` columns, which
    retain their existing values. Both inputs must have one row per non-null key.
    """
    if existing is None:
        return updates
    old = existing.select(key, F.struct(*updates.columns).alias("old"))
    new = updates.select(key, F.struct(*updates.columns).alias("new"))
    prefer_new = F.coalesce("new", "old")
    prefer_old = F.coalesce("old", "new")
    return old.join(new, key, "full").select(
        *[
            (prefer_old if name in keep else prefer_new)[name].alias(name)
            for name in updates.columns
        ]
    )
