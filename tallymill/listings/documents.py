"""Import marketplace listings as a collection of nested product documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.formats.migration import Migration, TextDataset
from tallymill.functions.columns import record
from tallymill.functions.dates import timestamp_ntz_lit
from tallymill.functions.jsonvalues import json_text
from tallymill.functions.text import has_content
from tallymill.listings.fields import listing_fields, with_cells
from tallymill.plans.runlog import Metrics, LoggedRun
from tallymill.plans.together import run_concurrently
from tallymill.sources.stored import StoredTable, stage_tables

PREMIUM_PRICE = 100
HIGH_RATING = 4
POPULAR_RATINGS = 50


class ImportCountError(RuntimeError):
    """Raised when the stored and quarantined row counts do not add up to the input row count."""


def product_documents(feed_df: DataFrame) -> DataFrame:
    """Build a nested document per parseable listing, with its non-blank fields in `original_data`.

    Flags are computed from unrounded values. Only display values are rounded.
    """
    raw_fields = F.transform_values("cells", lambda _, value: value.try_cast("string"))
    default_description = F.concat(F.lit("Description for "), "product_name")
    return listing_fields(feed_df).select(
        F.format_string("PROD_%06d", "row_no").alias("doc_id"),
        "product_name",
        "category",
        F.coalesce("description_text", default_description).alias("description"),
        F.struct(
            "actual_price",
            "discounted_price",
            "discount_amount",
            "discount_percentage",
            "has_discount",
        ).alias("pricing"),
        F.struct("average_rating", "total_ratings", "rating_category").alias("ratings"),
        record(
            premium=F.col("exact_actual_price") >= PREMIUM_PRICE,
            highly_rated=F.col("exact_rating") >= HIGH_RATING,
            popular=F.col("total_ratings") >= POPULAR_RATINGS,
            on_sale="has_discount",
        ).alias("analytics"),
        F.map_filter(raw_fields, lambda _, text: has_content(text)).alias(
            "original_data"
        ),
    )


def import_documents(
    feed_df: DataFrame,
    output_dir: str,
    source: str,
    imported_at: datetime,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite `product_documents` from the listing feed and return the stored documents.

    Rows whose listing is not a JSON object are quarantined in `unreadable_listings`. Both row
    counts are recorded in the run log. If they do not add up to the input row count, the job
    fails without changing either table.
    """
    spark = feed_df.sparkSession
    documents_table = StoredTable(spark, f"{output_dir}/product_documents")
    quarantine_table = StoredTable(spark, f"{output_dir}/unreadable_listings")
    audit_columns = {
        "source": F.lit(source),
        "imported_at": timestamp_ntz_lit(imported_at),
    }
    documents_df = product_documents(feed_df).withColumns(audit_columns)
    malformed_df = (
        with_cells(feed_df).filter(F.isnull("cells")).select("row_no", "listing")
    )

    def write_tables() -> Metrics:
        staged_tables = stage_tables(
            spark, [(documents_table, documents_df), (quarantine_table, malformed_df)]
        )
        count_actions = [
            *(staged.rows.count for staged in staged_tables),
            feed_df.count,
        ]
        stored_count, skipped_count, input_count = run_concurrently(
            spark, count_actions
        )
        if stored_count + skipped_count != input_count:
            raise ImportCountError(
                f"{stored_count} stored and {skipped_count} skipped of {input_count} rows"
            )
        for staged in staged_tables:
            staged.publish()
        return {"records": stored_count, "skipped": skipped_count}

    with LoggedRun(spark, output_dir, run_id) as run:
        run.records = run.stage("import", write_tables)["records"]
    return documents_table.read()


def migrate_listing_arrays(
    spark: SparkSession, path: str, output_dir: str
) -> DataFrame:
    """Migrate JSON arrays of `row_no` and `listing` to Parquet, allowing arbitrary listing keys.

    Returns one row per string field, with its key in `header` and its value in `cell`. A listing
    with no string fields yields one row with nulls in both.
    """
    schema = {"row_no": "bigint", "listing": "map<string,variant>"}
    dataset = TextDataset("listings", path, "json-array", schema)
    migration = Migration(spark, [dataset], output_dir)
    migration.run()
    string_fields = F.transform_values("listing", lambda _, value: json_text(value))
    exploded_fields = F.explode_outer(
        F.map_filter(string_fields, lambda _, text: text.isNotNull())
    )
    return (
        migration.target(dataset)
        .read()
        .select("row_no", exploded_fields.alias("header", "cell"))
    )
