"""Referential integrity checks, since Spark does not enforce foreign keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import or_zero, rounded_ratio
from tallymill.operators.reshape import merge_summaries
from tallymill.sources.tables import create_literal_df


class ForeignKey(NamedTuple):
    """A foreign key: the values of `column_name` must exist in a column of the referenced table."""

    column_name: str
    foreign_table_name: str
    foreign_column_name: str


class ReferentialIntegrityError(RuntimeError):
    """Raised when foreign key values are missing from the referenced table."""


def key_coverage(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting distinct `keys` and those `missing` from the reference table.

    Null counts as one key and is always missing. `score` is the fraction of keys matched, or 0
    for empty input.
    """
    reference_keys = (
        reference_df.select(key).distinct().withColumn("is_known", F.lit(True))
    )
    key_count = F.count("*")
    matched_count = F.count("is_known")
    score = or_zero(rounded_ratio(matched_count, key_count, places=4)).cast(
        "decimal(10,4)"
    )
    return (
        df.select(key)
        .distinct()
        .join(reference_keys, key, "left")
        .agg(
            key_count.alias("keys"),
            (key_count - matched_count).alias("missing"),
            score.alias("score"),
        )
    )


def check_foreign_keys(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per foreign key, counting its distinct non-null orphan keys as `unresolved`.

    All foreign keys are checked in a single scan of `df`, so their columns need a common type.
    """
    key_columns = [fk.column_name for fk in foreign_keys]
    child_keys = df.unpivot([], key_columns, "column_name", "key").dropna()
    parent_keys = [
        tables[table].select(
            F.lit(column).alias("column_name"),
            F.col(key).alias("key"),
            F.lit(1).alias("offered"),
        )
        for column, table, key in foreign_keys
    ]
    unresolved_counts = (
        merge_summaries(child_keys, *parent_keys, on=["column_name", "key"])
        .groupBy("column_name")
        .agg(F.count_if(F.isnull("offered")).alias("unresolved"))
    )
    schema = ", ".join(f"{field} string" for field in ForeignKey._fields)
    foreign_keys_df = create_literal_df(
        df.sparkSession, [fk._asdict() for fk in foreign_keys], schema
    )
    return merge_summaries(
        foreign_keys_df, unresolved_counts, on=["column_name"]
    ).fillna(0)
