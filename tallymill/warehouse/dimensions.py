"""Build the customer, product and store dimensions from their raw feeds.

Feeds are deduplicated by id, keeping the earliest row, so that dimension joins never fan out.
Ids are matched exactly, rows with a null id are dropped, and malformed values become null.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, alias_columns
from tallymill.functions.parsing import parse_amount, parse_count, parse_date
from tallymill.operators.history import merge_history
from tallymill.operators.keyed import first_per_key, last_per_key
from tallymill.operators.reshape import union_by_name
from tallymill.sources.tables import create_literal_df

UNKNOWN_KEY = -1
TRACKED_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "city",
    "state",
    "postal_code",
    "segment",
)


def _deduplicate_members(
    feed: DataFrame, id_column: str, attributes: Mapping[str, ColumnOrName]
) -> DataFrame:
    deduped_df = first_per_key(
        feed.filter(F.col(id_column).isNotNull()), [id_column], "row_no"
    )
    return deduped_df.select(
        id_column, F.col("row_no").alias("source_row_no"), *alias_columns(attributes)
    )


def customer_members(feed: DataFrame) -> DataFrame:
    """Return one typed row per customer."""
    name_parts = [F.coalesce(name, F.lit("")) for name in ("first_name", "last_name")]
    attributes = {
        "full_name": F.concat_ws(" ", *name_parts),
        **{
            name: name
            for name in ("first_name", "last_name", "email", "phone", "gender")
        },
        "birth_date": parse_date("birth_date"),
        **{
            name: name
            for name in ("address", "city", "state", "postal_code", "country")
        },
        "customer_segment": "segment",
        "registration_date": parse_date("registration_date"),
    }
    return _deduplicate_members(feed, "customer_id", attributes)


def product_members(feed: DataFrame) -> DataFrame:
    """Return one typed row per product; `category_l1` is the top level of its `A>B>C` category path."""
    attributes = {
        "product_name": "product_name",
        "category_l1": F.substring_index("category", ">", 1),
        "brand": "brand",
        "list_price": parse_amount("price"),
        "standard_cost": parse_amount("cost"),
        "launch_date": parse_date("launch_date"),
        "product_description": "description",
    }
    return _deduplicate_members(feed, "product_id", attributes)


def store_members(feed: DataFrame) -> DataFrame:
    """Return one typed row per store."""
    passthrough_columns = (
        "store_name",
        "store_type",
        "address",
        "city",
        "state",
        "postal_code",
    )
    attributes = {
        **{name: name for name in passthrough_columns},
        "store_size_sqft": parse_count("size_sqft"),
        "store_manager": "manager",
        "opening_date": parse_date("opening_date"),
    }
    return _deduplicate_members(feed, "store_id", attributes)


@dataclass(frozen=True)
class Dimension:
    """A dimension table's name, source feed, natural and surrogate keys, and transformation."""

    table: str
    feed: str
    id_column: str
    key_column: str
    members: Callable[[DataFrame], DataFrame]

    def additions(self, existing_df: DataFrame | None, feed: DataFrame) -> DataFrame:
        """Return the feed's new members, plus the unknown member on the initial load.

        Surrogate keys continue from the highest existing key in arrival order and may have gaps.
        They are derived from the source row numbers, which are already unique, to avoid a sort.
        """
        new_members = self.members(feed)
        max_key = F.lit(0)
        if existing_df is not None:
            new_members = new_members.join(existing_df, self.id_column, "left_anti")
            max_key = F.greatest(
                existing_df.agg(F.max(self.key_column)).scalar(), max_key
            )
        surrogate_key = (
            F.col("source_row_no") - feed.agg(F.min("row_no")).scalar() + max_key + 1
        )
        keyed_df = new_members.select(surrogate_key.alias(self.key_column), "*")
        if existing_df is not None:
            return keyed_df
        unknown_rows = [{self.key_column: UNKNOWN_KEY}]
        return union_by_name(
            [
                keyed_df,
                create_literal_df(
                    feed.sparkSession, unknown_rows, f"{self.key_column} bigint"
                ),
            ]
        )


CUSTOMERS = Dimension(
    "customers", "stg_customers", "customer_id", "customer_key", customer_members
)
PRODUCTS = Dimension(
    "products", "stg_products", "product_id", "product_key", product_members
)
STORES = Dimension("stores", "stg_stores", "store_id", "store_key", store_members)
DIMENSIONS = (CUSTOMERS, PRODUCTS, STORES)


def customer_history(existing_df: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Merge a batch into the SCD Type 2 history, using the last row per customer and load date."""
    updates_df = feed.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("load_timestamp").cast("date").alias("effective_date"),
        "row_no",
        *TRACKED_ATTRIBUTES,
    )
    latest_df = last_per_key(updates_df, ["customer_id", "effective_date"], "row_no")
    return merge_history(existing_df, latest_df, "customer_id", TRACKED_ATTRIBUTES)
