"""Stage the warehouse's four CSV feeds as raw text with lineage columns."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_columns
from tallymill.functions.dates import timestamp_ntz_lit
from tallymill.functions.numbers import or_zero
from tallymill.operators.profile import null_cells
from tallymill.plans.together import run_concurrently
from tallymill.sources.formats import SingleLineCsv, read_csv_with_header
from tallymill.sources.schemas import LINEAGE_COLUMNS, TABLE_SCHEMAS, Columns

FEED_FILES = {
    "stg_sales": "sales_data.csv",
    "stg_customers": "customer_data.csv",
    "stg_products": "product_data.csv",
    "stg_stores": "store_data.csv",
}


def get_required_columns(feed: str) -> Columns:
    """Return the columns required in a feed's CSV file."""
    return {
        name: dtype
        for name, dtype in TABLE_SCHEMAS[feed].items()
        if name not in LINEAGE_COLUMNS
    }


def read_feed_files(
    spark: SparkSession,
    input_dir: str,
    load_time: datetime,
    single_line_feeds: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Read each feed's CSV file from `input_dir`, adding the file name and load timestamp.

    Values are not trimmed or parsed. A missing file or column raises before any table is modified.
    Feeds in `single_line_feeds` must have no multiline fields, so each can be read in parallel.
    """

    def read_feed(feed: str) -> DataFrame:
        columns = get_required_columns(feed)
        path = f"{input_dir}/{FEED_FILES[feed]}"
        source = SingleLineCsv(path) if feed in single_line_feeds else path
        return read_csv_with_header(spark, source, columns).select(
            *columns,
            F.lit(FEED_FILES[feed]).alias("file_name"),
            timestamp_ntz_lit(load_time).alias("load_timestamp"),
        )

    return dict(
        zip(
            FEED_FILES,
            run_concurrently(spark, [partial(read_feed, feed) for feed in FEED_FILES]),
        )
    )


def compute_staging_totals(
    feed: str, staged_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Compute a staged feed's control totals for reconciliation with the source system."""
    columns = get_required_columns(feed)
    lengths = [
        or_zero(F.sum(F.length(name)))
        for name, dtype in columns.items()
        if dtype == "string"
    ]
    return staged_df.agg(
        F.lit(feed).alias("table_name"),
        F.count("*").alias("row_count"),
        null_cells(list(columns)).alias("null_cells"),
        sum_columns(lengths).alias("text_length"),
        F.coalesce(F.max("file_name"), F.lit(FEED_FILES[feed])).alias("file_name"),
        F.coalesce(F.max("load_timestamp"), timestamp_ntz_lit(load_time)).alias(
            "load_timestamp"
        ),
    )
