"""Detect hot keys and mitigate join skew by broadcasting or salting."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.scratch import materialize
from tallymill.plans.sizes import fits_broadcast
from tallymill.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tallymill.hotKeyRows"
"""Session config for the minimum number of rows a key must have to be salted."""

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 200


class KeySample:
    """A shared sample of several key columns, so that one scan finds the hot keys of each.

    The sample is taken and materialized lazily, on first access.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._source = rows.select(*keys)

    @cached_property
    def rows(self) -> DataFrame:
        """The sampled keys."""
        return materialize(_sample_rows(self._source), "keys")


KeySource = DataFrame | KeySample


def find_hot_keys(rows: KeySource, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's `xxhash64` to its number of salt buckets.

    A key is hot if its rows would fill more than half an average shuffle partition, so the number
    of hot keys is less than twice the partition count. Detection uses a sample, which affects only
    how work is distributed and never the join result.
    """
    sample_df = (
        rows.rows if isinstance(rows, KeySample) else _sample_rows(rows.select(*keys))
    )
    spark = sample_df.sparkSession
    min_sampled_rows = min(_min_hot_key_rows(spark), _SAMPLED_ROWS_PER_HOT_KEY)
    max_buckets = 2 * get_shuffle_partitions(spark)
    hashed_df = sample_df.select(F.xxhash64(*keys).alias("key"))
    top_keys_df = (
        hashed_df.rollup("key").count().orderBy(F.desc("count")).limit(max_buckets + 1)
    )
    counts = dict(top_keys_df.collect())
    total = counts.pop(None, 0)
    return {
        key_hash: math.ceil(count * max_buckets / total)
        for key_hash, count in counts.items()
        if count >= min_sampled_rows and count * max_buckets > total
    }


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    keys_from: KeySource | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to `lookup_df`, which must have one row per join key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled: hot keys
    are salted across several tasks, and only their lookup rows are replicated.
    `how` is `left` or `inner`. `keys_from` is a cheaper source with the same keys as `rows`, used
    for hot key detection.
    """
    # Join key types must match for equal keys to have the same hash on both sides.
    # Cast only on a mismatch: a redundant cast would reshuffle a lookup already grouped by its key.
    casts = {
        key: dtype
        for key, dtype in set(rows.dtypes) - set(lookup_df.dtypes)
        if key in on
    }
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(dtype) for key, dtype in casts.items()}
    )
    lookup_keys = [F.col(key).alias(f"_member_{key}") for key in on]
    value_cols = [name for name in lookup_df.columns if name not in on]
    right_df = lookup_df.select(*lookup_keys, *value_cols)
    equals = F.equal_null if nulls_match else operator.eq
    conditions = [equals(F.col(key), F.col(f"_member_{key}")) for key in on]
    left_df = rows
    if fits_broadcast(right_df):
        right_df = F.broadcast(right_df)
    elif hot_keys := find_hot_keys(rows if keys_from is None else keys_from, on):
        # Salt by input partition ID: it spreads even identical rows and is stable on task retry.
        left_df = rows.withColumn(
            "_piece", F.spark_partition_id() % _salt_bucket_count(on, hot_keys)
        )
        salts = F.sequence(
            F.lit(0), _salt_bucket_count([f"_member_{key}" for key in on], hot_keys) - 1
        )
        right_df = right_df.withColumn("_member_piece", F.explode(salts))
        conditions.append(F.col("_piece") == F.col("_member_piece"))
    return left_df.join(right_df, conditions, how).select(*rows.columns, *value_cols)


def skew_join_all(
    rows: DataFrame,
    lookups_by_key: Mapping[str, DataFrame],
    keys_from: KeySource | None = None,
) -> DataFrame:
    """Left-join several lookup tables, each on its own join key."""
    joined_df = rows
    key_source = rows if keys_from is None else keys_from
    if len(lookups_by_key) > 1 and not isinstance(key_source, KeySample):
        key_source = KeySample(key_source, list(lookups_by_key))
    for key, lookup_df in lookups_by_key.items():
        joined_df = skew_join(joined_df, lookup_df, [key], keys_from=key_source)
    return joined_df


def _min_hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def _sample_rows(rows: DataFrame) -> DataFrame:
    fraction = _SAMPLED_ROWS_PER_HOT_KEY / _min_hot_key_rows(rows.sparkSession)
    return rows.sample(min(1.0, fraction), seed=0)


def _salt_bucket_count(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
    key_hash = F.xxhash64(*keys)
    bucket_counts = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.items())})"
    )
    return F.when(key_hash.isin(list(hot_keys)), bucket_counts[key_hash]).otherwise(1)
