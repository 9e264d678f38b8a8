"""Transform raw point-of-sale lines into typed lines, sales facts and daily store summaries."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import date_key, day_name
from tallymill.functions.numbers import (
    MONEY,
    floor_div,
    money_mean,
    money_sum,
    or_zero,
    rounded_ratio,
)
from tallymill.functions.parsing import parse_amount, parse_count
from tallymill.operators.ordering import with_group_row_number
from tallymill.operators.reshape import with_columns_evaluated_once
from tallymill.operators.skew import KeySource, KeySample, skew_join, skew_join_all
from tallymill.plans.scratch import materialize
from tallymill.warehouse.calendar import DEFAULT_CALENDAR, UNKNOWN_DATE_KEY, Calendar
from tallymill.warehouse.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    STORES,
    UNKNOWN_KEY,
    Dimension,
)

LoadedDimensions = Mapping[Dimension, DataFrame]

DELIVERY_KEY = ("file_name", "load_timestamp")
"""Columns that identify the delivery a staged row belongs to."""

MONTH_COLUMN = "sale_month"
"""Partition column of the fact table: the `yyyyMM` part of the date key."""

_BASKET_KEY = ("date_key", "transaction_id")
_ADDITIVE_MEASURES = (
    "quantity_sold",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "total_cost",
)


def parse_sales_lines(
    staged_sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Parse staged lines that have a transaction id into typed columns, keeping duplicates.

    A malformed quantity defaults to 1, and a malformed price or discount to 0. These defaults
    are not used to compute amounts: gross and net are 0 unless all their inputs are valid.
    `sale_date` is null if the date is malformed or outside the calendar.
    """
    parsed_df = staged_sales.filter(F.col("transaction_id").isNotNull()).withColumns(
        {
            "quantity": parse_count("quantity"),
            "unit_price": parse_amount("unit_price"),
            "discount": parse_amount("discount"),
        }
    )
    gross = F.col("quantity") * F.col("unit_price")
    return parsed_df.select(
        "transaction_id",
        calendar.parse("transaction_date").alias("sale_date"),
        "customer_id",
        "product_id",
        "store_id",
        F.coalesce("quantity", F.lit(1)).alias("quantity_sold"),
        or_zero("unit_price").alias("unit_price"),
        or_zero("discount").alias("discount_amount"),
        or_zero(gross).cast("decimal(20,2)").alias("gross_amount"),
        or_zero(gross - F.col("discount")).cast("decimal(20,2)").alias("net_amount"),
        "payment_method",
        "promotion_code",
        *DELIVERY_KEY,
    )


def filter_to_calendar(lines: DataFrame) -> DataFrame:
    """Keep the lines whose sale date is within the calendar's date range."""
    return lines.filter(F.col("sale_date").isNotNull())


def parse_sales_lines_in_calendar(
    staged_sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Apply `parse_sales_lines` and `filter_to_calendar`, pushing the date filter down to the scan."""
    lines = parse_sales_lines(
        staged_sales.filter(calendar.covers("transaction_date")), calendar
    )
    return filter_to_calendar(
        with_columns_evaluated_once(lines, {"sale_date": F.col("sale_date")})
    )


def with_dimension_keys(
    lines: DataFrame, dimensions: LoadedDimensions, keys_from: KeySource | None = None
) -> DataFrame:
    """Replace the sale date and natural keys with dimension keys; products also add `total_cost`.

    Unmatched rows get the unknown member's key, which preserves referential integrity. See
    `operators.skew.skew_join` for `keys_from`.
    """
    sale_date_key = F.coalesce(date_key("sale_date"), F.lit(UNKNOWN_DATE_KEY))
    date_keyed_df = lines.withColumn("date_key", sale_date_key).drop("sale_date")
    return _with_member_keys(date_keyed_df, dimensions, keys_from)


def _with_member_keys(
    lines: DataFrame, dimensions: LoadedDimensions, keys_from: KeySource | None
) -> DataFrame:
    lookups, columns = {}, {}
    for dimension, dim_df in dimensions.items():
        lookup_columns = [dimension.id_column, dimension.key_column]
        columns[dimension.key_column] = F.coalesce(
            dimension.key_column, F.lit(UNKNOWN_KEY)
        )
        if dimension == PRODUCTS:
            lookup_columns.append("standard_cost")
            columns["total_cost"] = F.col("quantity_sold") * or_zero("standard_cost")
        lookups[dimension.id_column] = dim_df.select(*lookup_columns)
    keyed_df = skew_join_all(lines, lookups, keys_from).withColumns(columns)
    return keyed_df.drop("standard_cost", *lookups)


def with_natural_keys(facts: DataFrame, dimensions: LoadedDimensions) -> DataFrame:
    """Look up the natural key for each surrogate key; the unknown member maps to null."""
    lookups = {
        dimension.key_column: dim_df.select(dimension.key_column, dimension.id_column)
        for dimension, dim_df in dimensions.items()
    }
    return skew_join_all(facts, lookups)


def sales_facts(lines: DataFrame, dimensions: LoadedDimensions) -> DataFrame:
    """Build one fact per line, with dimension keys and a per-transaction line number in load order."""
    line_no_col = "line_item_number"
    key_sample = KeySample(
        lines, ["transaction_id", *(dim.id_column for dim in dimensions)]
    )
    numbered_df = with_group_row_number(
        lines, line_no_col, ["transaction_id"], ["load_timestamp"], key_sample
    )
    columns = {
        line_no_col: F.col(line_no_col).cast("int"),
        MONTH_COLUMN: floor_div("date_key", 100).cast("int"),
    }
    return with_dimension_keys(numbered_df, dimensions, key_sample).withColumns(columns)


def build_incremental_facts(
    existing_df: DataFrame, lines: DataFrame, dimensions: LoadedDimensions
) -> DataFrame:
    """Build the facts to append, continuing the line numbering of existing transactions.

    A transaction can reappear under any date, so every month partition is searched. The scan
    reads only two columns and skips files outside the new lines' transaction id range.
    """
    id_col = "transaction_id"
    line_no_col = "line_item_number"
    min_id, max_id = lines.agg(F.min(id_col), F.max(id_col)).first()
    in_range_df = existing_df.filter(
        F.col(id_col).between(F.lit(min_id), F.lit(max_id))
    )
    max_line_numbers = in_range_df.groupBy(id_col).agg(F.max(line_no_col).alias("used"))
    line_offsets = max_line_numbers.join(
        lines.select(id_col).distinct(), id_col, "left_semi"
    )
    line_offsets = materialize(line_offsets, "transactions")
    new_facts = skew_join(
        sales_facts(lines, dimensions), line_offsets, [id_col], keys_from=lines
    )
    return new_facts.withColumn(line_no_col, F.col(line_no_col) + or_zero("used")).drop(
        "used"
    )


def build_date_filter(date_keys: Collection[int]) -> Column:
    """Build a filter on the given date keys, with a month predicate for partition pruning."""
    months = sorted({key // 100 for key in date_keys})
    return F.col(MONTH_COLUMN).isin(months) & F.col("date_key").isin(list(date_keys))


def build_daily_store_summary(facts: DataFrame) -> DataFrame:
    """Aggregate sales, cost and profit by date and store. Both averages are per line item."""
    return _summarise_baskets(_aggregate_to_baskets(facts, "store_key", "customer_key"))


def build_daily_store_summary_from_lines(
    lines: DataFrame, dimensions: LoadedDimensions
) -> DataFrame:
    """Build the daily store summary directly from lines, joining only products at the line grain."""
    lines_with_cost = with_dimension_keys(lines, {PRODUCTS: dimensions[PRODUCTS]})
    baskets = _aggregate_to_baskets(lines_with_cost, "store_id", "customer_id")
    basket_dimensions = {dim: dimensions[dim] for dim in (STORES, CUSTOMERS)}
    return _summarise_baskets(
        _with_member_keys(baskets, basket_dimensions, keys_from=lines)
    )


def _aggregate_to_baskets(
    lines: DataFrame, store_col: str, customer_col: str
) -> DataFrame:
    """Pre-aggregate lines to the coarsest grain that preserves the summary's distinct counts."""
    sums = [F.sum(name).alias(name) for name in _ADDITIVE_MEASURES]
    return lines.groupBy(*_BASKET_KEY, store_col, customer_col).agg(
        F.count("*").alias("lines"), *sums
    )


def _summarise_baskets(baskets: DataFrame) -> DataFrame:
    aggregations = {
        "total_transactions": F.count_distinct("transaction_id"),
        "total_line_items": F.sum("lines"),
        "total_customers": F.count_distinct("customer_key"),
        "total_quantity": F.sum("quantity_sold"),
        "total_gross_amount": money_sum("gross_amount"),
        "total_discount_amount": money_sum("discount_amount"),
        "total_net_amount": money_sum("net_amount"),
        "total_cost": money_sum("total_cost"),
    }
    totals = baskets.groupBy("date_key", "store_key").agg(*alias_columns(aggregations))
    mean_net = rounded_ratio("total_net_amount", "total_line_items")
    mean_quantity = rounded_ratio("total_quantity", "total_line_items")
    return totals.select(
        "*",
        (F.col("total_net_amount") - F.col("total_cost"))
        .cast(MONEY)
        .alias("total_profit"),
        mean_net.cast("decimal(20,2)").alias("average_transaction_value"),
        mean_quantity.cast("decimal(12,2)").alias("average_items_per_transaction"),
    )


def build_daily_rollup(summary: DataFrame) -> DataFrame:
    """Roll up the store summary to company-wide daily sales without reading the fact table.

    Distinct counts are not additive, so a customer who visits two stores counts twice. The
    average is the unweighted mean of the stores' averages.
    """
    key = F.col("date_key")
    day = F.make_date(F.floor(key / 10_000), F.floor(key / 100) % 100, key % 100)
    totals = (
        summary.filter(key != UNKNOWN_DATE_KEY)
        .groupBy(key)
        .agg(
            money_sum("total_net_amount").alias("daily_sales"),
            F.sum("total_transactions").alias("daily_transactions"),
            F.sum("total_customers").alias("daily_customers"),
            money_mean("average_transaction_value").alias("avg_transaction_value"),
        )
    )
    return totals.select(
        day.alias("date_actual"), day_name(day).alias("day_name"), "*"
    ).drop(key)
