"""Standardise and stage web transactions, order lines and the product catalogue."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.labels import label_by_upper_bound
from tallymill.functions.numbers import finite_or_null, money_sum, or_zero, ratio
from tallymill.functions.parsing import parse_amount, parse_date
from tallymill.operators.keyed import first_per_key
from tallymill.operators.reshape import union_by_name
from tallymill.plans.runlog import format_error
from tallymill.plans.together import run_concurrently
from tallymill.quality.gate import Dataset
from tallymill.retail.lines import HEADER_ALIASES, with_dates
from tallymill.sources.formats import CsvPath, read_csv_with_header
from tallymill.sources.schemas import TABLE_SCHEMAS, Columns
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import create_literal_df

PRICE_TIERS = {"Budget": 25, "Mid-range": 100, "Premium": 500}
"""Inclusive upper bound of each price tier; higher prices are 'Luxury'."""

MAX_AGE = timedelta(days=1)

_CATALOGUE_COLUMNS = ("product_id", "product_name", "category", "brand", "price")
_SUMMARY_SCHEMA = (
    "source string, status string, records bigint, null_dates bigint, null_amounts bigint, "
    "newest_date date, amount_total decimal(38,2), is_fresh boolean, error string"
)
_log = logging.getLogger(__name__)


def standard_web(raw_df: DataFrame) -> DataFrame:
    """Parse the date and total amount of web transactions, keeping refunds negative."""
    return raw_df.withColumns(
        {
            "transaction_date": parse_date("transaction_date"),
            "total_amount": parse_amount("total_amount", signed=True),
        }
    )


def standard_retail(raw_df: DataFrame) -> DataFrame:
    """Parse order line dates, nullify non-finite discounts and add `profit_ratio`.

    `profit_ratio` defaults to 0 where it cannot be computed.
    """
    return with_dates(raw_df).withColumns(
        {
            "discount_rate": finite_or_null("discount_rate"),
            "profit_ratio": or_zero(ratio("profit_amount", "sales_amount")),
        }
    )


def standard_products(raw_df: DataFrame) -> DataFrame:
    """Deduplicate products, parse price and launch date, and add `price_tier`.

    Keeps the first row per `product_id`. `price_tier` is null unless the price is positive.
    """
    deduped_df = first_per_key(
        raw_df.dropna(subset="product_id"), ["product_id"], "row_no"
    )
    parsed_df = deduped_df.select(*_CATALOGUE_COLUMNS, "launch_date").withColumns(
        {"price": parse_amount("price"), "launch_date": parse_date("launch_date")}
    )
    tier = F.when(
        F.col("price") > 0, label_by_upper_bound("price", PRICE_TIERS, "Luxury")
    )
    return parsed_df.withColumn("price_tier", tier)


@dataclass(frozen=True)
class Source:
    """Configuration for reading, standardising, summarising and validating a source."""

    table: str
    columns: Columns
    standardise: Callable[[DataFrame], DataFrame]
    key: str
    judged_columns: tuple[str, ...]
    date_column: str
    amount_column: str
    is_daily: bool = True
    aliases: Mapping[str, str] = field(default_factory=dict)

    def dataset(self, staged_df: DataFrame) -> Dataset:
        """Build the quality gate's input dataset from the source's staged rows."""
        return Dataset(staged_df.select(*self.judged_columns), self.key)


SOURCES = {
    "web": Source(
        table="web_transactions",
        columns=TABLE_SCHEMAS["web_transactions"],
        standardise=standard_web,
        key="transaction_id",
        judged_columns=tuple(TABLE_SCHEMAS["web_transactions"]),
        date_column="transaction_date",
        amount_column="total_amount",
        aliases={
            "price": "unit_price",
            "total": "total_amount",
            "region": "sales_region",
        },
    ),
    "retail": Source(
        table="retail_orders",
        columns=TABLE_SCHEMAS["retail_orders"],
        standardise=standard_retail,
        key="row_id",
        judged_columns=tuple(TABLE_SCHEMAS["retail_orders"]),
        date_column="order_date",
        amount_column="sales_amount",
        aliases=HEADER_ALIASES,
    ),
    "products": Source(
        table="stg_products",
        columns={
            name: TABLE_SCHEMAS["stg_products"][name]
            for name in ("row_no", *_CATALOGUE_COLUMNS, "launch_date")
        },
        standardise=standard_products,
        key="product_id",
        judged_columns=_CATALOGUE_COLUMNS,
        date_column="launch_date",
        amount_column="price",
        is_daily=False,
    ),
}


def get_staging_table(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    """Return the staging table for the named source."""
    return StoredTable(spark, f"{output_dir}/staged_{name}")


def find_unreadable_sources(
    spark: SparkSession, paths: Mapping[str, CsvPath]
) -> dict[str, str]:
    """Return errors, keyed by source, for input files that are missing or lack a column."""
    return _collect_source_errors(spark, paths, lambda _name, _raw_df: None)


def stage_sources(
    spark: SparkSession, paths: Mapping[str, CsvPath], output_dir: str
) -> dict[str, str]:
    """Overwrite each source's staging table from its CSV and return errors keyed by source.

    Each CSV must have a header. A failed source keeps its existing table and does not block the
    others.
    """

    def stage_source(name: str, raw_df: DataFrame) -> None:
        get_staging_table(spark, output_dir, name).replace(
            SOURCES[name].standardise(raw_df)
        )

    return _collect_source_errors(spark, paths, stage_source)


def _collect_source_errors(
    spark: SparkSession,
    paths: Mapping[str, CsvPath],
    handler: Callable[[str, DataFrame], None],
) -> dict[str, str]:
    def try_process_source(name: str) -> str | None:
        source = SOURCES[name]
        try:
            handler(
                name,
                read_csv_with_header(
                    spark, paths[name], source.columns, source.aliases
                ),
            )
        except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
            _log.error("source %s failed: %s", name, format_error(error))
            return format_error(error)
        return None

    errors = run_concurrently(
        spark, [partial(try_process_source, name) for name in paths]
    )
    return {name: error for name, error in zip(paths, errors) if error}


def ingest_sources(
    spark: SparkSession, paths: Mapping[str, CsvPath], output_dir: str, run_date: date
) -> DataFrame:
    """Stage the CSV sources in `paths`, then log and return one summary row per source.

    A daily source is fresh if its latest date is no more than one day before the run date.
    """
    errors = stage_sources(spark, paths, output_dir)
    failures = [
        {"source": name, "status": "failed", "error": errors[name]} for name in errors
    ]
    load_summaries = [
        _build_load_summary(
            name, get_staging_table(spark, output_dir, name).read(), run_date
        )
        for name in paths
        if name not in errors
    ]
    summary_df = union_by_name(
        [create_literal_df(spark, failures, _SUMMARY_SCHEMA), *load_summaries]
    )
    log_table = StoredTable(spark, f"{output_dir}/ingest_log")
    return log_table.append(summary_df.withColumn("run_date", F.lit(run_date))).drop(
        "run_date"
    )


def _build_load_summary(name: str, staged_df: DataFrame, run_date: date) -> DataFrame:
    source = SOURCES[name]
    latest_date = F.max(source.date_column)
    is_fresh = (latest_date >= run_date - MAX_AGE).eqNullSafe(True)
    return staged_df.agg(
        F.lit(name).alias("source"),
        F.lit("success").alias("status"),
        F.count("*").alias("records"),
        F.count_if(F.isnull(source.date_column)).alias("null_dates"),
        F.count_if(F.isnull(source.amount_column)).alias("null_amounts"),
        latest_date.alias("newest_date"),
        money_sum(source.amount_column).alias("amount_total"),
        F.when(F.lit(source.is_daily), is_fresh).alias("is_fresh"),
    )
