"""Slowly changing dimensions (SCD Type 2): one row per key and period of unchanged attributes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.keyed import last_per_key

OPEN_END_DATE = date(9999, 12, 31)


def merge_history(
    history: DataFrame | None, updates: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge a batch of updates into the history, expiring changed versions and adding new ones.

    `updates` must have one row per key and `effective_date`. An update overwrites an existing
    version with the same date, so re-merging the latest batch is idempotent. Keys absent from the
    batch are left unchanged.
    """
    updates = updates.select(key, "effective_date", *attributes)
    if history is None:
        return _build_versions(updates, key, attributes)
    updated_keys = updates.select(key).distinct()
    existing = history.join(updated_keys, key, "left_semi").select(*updates.columns)
    candidates = existing.withColumn("_is_new", F.lit(False)).unionByName(
        updates.withColumn("_is_new", F.lit(True))
    )
    deduped = last_per_key(candidates, [key, "effective_date"], "_is_new")
    return history.join(updated_keys, key, "left_anti").unionByName(
        _build_versions(deduped, key, attributes)
    )


def _build_versions(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    # With at most one row per key and day, window partitions stay small even for hot keys.
    window = Window.partitionBy(key).orderBy("effective_date")
    values = F.struct(*attributes)
    next_start = F.lead("effective_date").over(window)
    return (
        df.withColumn("_unchanged", values.eqNullSafe(F.lag(values).over(window)))
        .filter(~F.col("_unchanged"))
        .select(
            key,
            "effective_date",
            F.coalesce(next_start, F.lit(OPEN_END_DATE)).alias("expiry_date"),
            next_start.isNull().alias("is_current"),
            *attributes,
        )
    )
