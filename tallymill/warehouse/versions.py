"""Attribute sales to the effective SCD Type 2 customer version rather than the first one loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.functions.numbers import money_sum, or_zero
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.operators.reshape import union_by_name
from tallymill.operators.skew import skew_join
from tallymill.sources.tables import create_literal_df
from tallymill.warehouse.dimensions import UNKNOWN_KEY

_VERSION_KEY_COLUMNS = ["customer_id", "effective_date"]


def with_version_keys(
    history_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Assign a surrogate `customer_key` to each customer version and append the unknown member.

    Versions in `existing_df` keep their keys; new keys continue from the current maximum.
    """
    key_dfs = []
    new_versions_df = history_df.select(*_VERSION_KEY_COLUMNS)
    max_key = 0
    if existing_df is not None:
        key_dfs.append(existing_df.select(*_VERSION_KEY_COLUMNS, "customer_key"))
        new_versions_df = new_versions_df.join(
            existing_df, _VERSION_KEY_COLUMNS, "left_anti"
        )
        max_key = max(0, existing_df.agg(F.max("customer_key")).first()[0])
    numbered_df = order_rows(new_versions_df, _VERSION_KEY_COLUMNS).rows
    key_dfs.append(
        numbered_df.select(
            *_VERSION_KEY_COLUMNS, (F.col(POSITION) + max_key).alias("customer_key")
        )
    )
    unknown_member = [{"customer_key": UNKNOWN_KEY}]
    unknown_member = create_literal_df(
        history_df.sparkSession, unknown_member, "customer_key bigint"
    )
    return union_by_name(
        [history_df.join(union_by_name(key_dfs), _VERSION_KEY_COLUMNS), unknown_member]
    )


def with_customer_versions(lines_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add `customer_key` as of each sales line's load date, and `current_customer_key`.

    Each defaults to `UNKNOWN_KEY` if no version matches. A customer has at most one version per
    load date, so versions are collected into a small array, which avoids join fan-out.
    """
    period = F.struct("effective_date", "expiry_date", "is_current", "customer_key")
    periods_df = versions_df.groupBy("customer_id").agg(
        F.collect_list(period).alias("periods")
    )
    load_date = F.col("load_timestamp").cast("date")

    def is_effective(version: Column) -> Column:
        return (version["effective_date"] <= load_date) & (
            load_date < version["expiry_date"]
        )

    def get_key_or_unknown(matches: Column) -> Column:
        return F.coalesce(F.get(matches, 0)["customer_key"], F.lit(UNKNOWN_KEY))

    key_columns = {
        "customer_key": get_key_or_unknown(F.filter("periods", is_effective)),
        "current_customer_key": get_key_or_unknown(
            F.filter("periods", lambda version: version["is_current"])
        ),
    }
    return (
        skew_join(lines_df, periods_df, ["customer_id"])
        .withColumns(key_columns)
        .drop("periods")
    )


def aggregate_sales_by_version(
    facts_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Return line counts and net sales for every version, by load-date and current attribution."""
    attributions = F.array(
        record(customer_key="customer_key", view=F.lit("loaded")),
        record(customer_key="current_customer_key", view=F.lit("current")),
    )
    aggregations = {}
    for view in ("loaded", "current"):
        net_amount = F.when(F.col("view") == view, F.col("net_amount"))
        aggregations |= {
            f"lines_as_{view}": F.count(net_amount),
            f"net_as_{view}": money_sum(net_amount),
        }
    totals_df = (
        facts_df.select("net_amount", F.inline(attributions))
        .groupBy("customer_key")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return versions_df.join(totals_df, "customer_key", "left").select(
        *_VERSION_KEY_COLUMNS,
        "customer_key",
        "is_current",
        "segment",
        "state",
        "city",
        *[or_zero(name).alias(name) for name in aggregations],
    )
