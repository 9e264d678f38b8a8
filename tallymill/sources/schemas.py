"""Explicit schemas for the raw tables, which avoid a schema inference job on every read."""

from collections.abc import Mapping

Columns = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in table order."""


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


LINEAGE_COLUMNS: Columns = {"file_name": "string", "load_timestamp": "timestamp_ntz"}

_SALES_COLUMNS: Columns = {
    **_string_columns(
        "transaction_id transaction_date customer_id product_id store_id"
    ),
    **_string_columns("quantity unit_price discount payment_method promotion_code"),
    **LINEAGE_COLUMNS,
}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "stg_sales": _SALES_COLUMNS,
    "keyed_sales": _SALES_COLUMNS,
    "stg_customers": {
        "row_no": "bigint",
        **_string_columns(
            "customer_id first_name last_name email phone gender birth_date"
        ),
        **_string_columns(
            "address city state postal_code country segment registration_date"
        ),
        **LINEAGE_COLUMNS,
    },
    "stg_products": {
        "row_no": "bigint",
        **_string_columns(
            "product_id product_name category brand price cost description"
        ),
        **_string_columns("launch_date listing"),
        **LINEAGE_COLUMNS,
    },
    "stg_stores": {
        "row_no": "bigint",
        **_string_columns(
            "store_id store_name store_type address city state postal_code"
        ),
        **_string_columns("size_sqft manager opening_date"),
        **LINEAGE_COLUMNS,
    },
    "retail_orders": {
        "row_id": "bigint",
        **_string_columns(
            "order_id order_date ship_date ship_mode customer_id customer_name segment"
        ),
        **_string_columns("country city state postal_code sales_region"),
        **_string_columns("product_id category sub_category product_name"),
        "sales_amount": "decimal(12,2)",
        "quantity": "int",
        "discount_rate": "double",
        "profit_amount": "decimal(12,2)",
    },
    "web_transactions": {
        **_string_columns("transaction_id customer_id product_id transaction_date"),
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        **_string_columns("total_amount status category sales_region payment_method"),
    },
    "taxi_trips": {
        "vendor_id": "int",
        **_string_columns("tpep_pickup_datetime tpep_dropoff_datetime"),
        "passenger_count": "int",
        "trip_distance": "double",
        "pickup_longitude": "double",
        "pickup_latitude": "double",
        "rate_code_id": "int",
        "store_and_fwd_flag": "string",
        "dropoff_longitude": "double",
        "dropoff_latitude": "double",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "total_amount": "double",
    },
    "campaign_customers": {
        "person_id": "bigint",
        "year_birth": "int",
        **_string_columns("education marital_status"),
        "income": "double",
        "mnt_wines": "int",
        "mnt_fruits": "int",
        "mnt_meat_products": "int",
        "mnt_fish_products": "int",
        "mnt_sweet_products": "int",
        "mnt_gold_prods": "int",
        "num_web_purchases": "int",
        "num_catalog_purchases": "int",
        "num_store_purchases": "int",
    },
    "price_ticks": {
        "message_id": "bigint",
        **_string_columns("message_key payload"),
        "received_at": "timestamp_ntz",
    },
    "media_titles": {
        **_string_columns(
            "show_id content_type title director cast_members country date_added"
        ),
        "release_year": "int",
        **_string_columns("rating duration listed_in description"),
    },
    "api_calls": {
        "call_id": "bigint",
        "api_name": "string",
        "called_at": "timestamp_ntz",
        **_string_columns("endpoint subject"),
        "response_time": "double",
        "status_code": "int",
        "success": "boolean",
        **_string_columns("error_message body"),
    },
    "log_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "storage_requirements": {
        "dataset_id": "bigint",
        **_string_columns("dataset_name data_size query_pattern schema_evolution"),
        **_string_columns("human_readable storage_cost"),
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )
