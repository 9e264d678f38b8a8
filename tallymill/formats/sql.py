"""DuckDB reference SQL for testing the storage queries, excluding benchmark measurements."""

from tallymill.functions.sql import amount, day, finite_or_null
from tallymill.sources.schemas import TABLE_SCHEMAS

_TOTALS = (
    "count(*) AS row_count, sum(amount) AS amount_total, avg(amount) AS amount_mean"
)

CROSS_FORMAT_ANSWERS = f"""
WITH web AS (
    SELECT *, {amount("total_amount", signed=True)} AS amount, {day("transaction_date")} AS sold_on
    FROM web_transactions)
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM (
    SELECT 'filter' AS query_name, NULL::VARCHAR AS label, NULL::INT AS month_number, {_TOTALS}
    FROM web WHERE sales_region = 'Coast'
    UNION ALL SELECT 'columns', NULL, NULL, {_TOTALS} FROM web
    UNION ALL SELECT 'date_range', NULL, NULL, {_TOTALS} FROM web WHERE sold_on >= '2024-06-01'
    UNION ALL SELECT 'by_category', category, NULL, {_TOTALS}
    FROM web WHERE category IS NOT NULL GROUP BY category
    UNION ALL SELECT 'monthly_regions', sales_region, month(sold_on), {_TOTALS}
    FROM web WHERE category = 'Electronics' AND sold_on IS NOT NULL AND sales_region IS NOT NULL
    GROUP BY sales_region, month(sold_on))
"""

CODEC_CONTROL_TOTALS = """
SELECT count(*) AS row_count, coalesce(sum(len(cells) - list_count(cells)), 0) AS null_cells,
       sum(unit_price) AS unit_price_total
FROM (SELECT unit_price, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM web_transactions)
"""


def _narrowing(column: str, data_type: str) -> str:
    if data_type == "string":
        size = f"coalesce(sum(strlen({column})), 0)::BIGINT"
        return f"""
        SELECT '{column}', if(count(DISTINCT {column}) < count(*) / 2, 'category', 'string'),
               NULL, NULL, count(DISTINCT {column}), {size}, {size}
        FROM campaign_customers"""
    if data_type == "double":
        value = finite_or_null(column)
        lossy_count = f"count(*) FILTER (try_cast({value} AS FLOAT)::DOUBLE IS DISTINCT FROM {value})"
        target_type = f"if({lossy_count} = 0, 'float', 'double')"
    else:
        value = column
        size = f"coalesce(greatest(max({column}), -1 - min({column})), 0)"
        target_type = f"""CASE WHEN {size} < 128 THEN 'tinyint' WHEN {size} < 32768 THEN 'smallint'
                          WHEN {size} < 2147483648 THEN 'int' ELSE 'bigint' END"""
    byte_widths = "MAP {'tinyint': 1, 'smallint': 2, 'int': 4, 'bigint': 8, 'float': 4, 'double': 8}"
    return f"""
    SELECT '{column}' AS column_name, {target_type} AS target_type, min({value})::DOUBLE AS min_value,
           max({value})::DOUBLE AS max_value, NULL::BIGINT AS distinct_count,
           count(*) * ({byte_widths})['{data_type}'] AS bytes_before,
           count(*) * ({byte_widths})[target_type] AS bytes_after
    FROM campaign_customers"""


CAMPAIGN_TYPE_NARROWING = " UNION ALL ".join(
    _narrowing(column, data_type)
    for column, data_type in TABLE_SCHEMAS["campaign_customers"].items()
)

CUSTOMER_CATEGORY_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS category_value,
           row_number() OVER (ORDER BY {column}) - 1 AS category_code, count(*) AS row_count,
           count(*) OVER () / (SELECT count(*) FROM {table}) AS uniqueness_ratio
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY uniqueness_ratio < 0.5"""
    for table in ("campaign_customers", "stg_customers")
    for column, data_type in TABLE_SCHEMAS[table].items()
    if data_type == "string"
)

FORMAT_RECOMMENDATION = """
WITH effects AS (
    SELECT dataset_id, dataset_name, listed, [
        {reason: 'data_size', points: if(data_size = 'large', [-2, -2, 3, 3][listed], 0)},
        {reason: 'query_pattern',
         points: if(query_pattern = 'analytics', [-3, -3, 4, 0][listed], 0)},
        {reason: 'schema_evolution',
         points: if(schema_evolution = 'frequent', [-1, -1, -1, 3][listed], 0)},
        {reason: 'human_readable',
         points: if(human_readable = 'required', [2, 2, -3, -3][listed], 0)},
        {reason: 'storage_cost', points: if(storage_cost = 'critical', [-2, -2, 3, 3][listed], 0)}
    ] AS effects
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS listed FROM storage_requirements)),
scored AS (
    SELECT *, ([5, 6, 8, 7][listed] + list_sum([e.points FOR e IN effects]))::INT AS score
    FROM effects)
SELECT dataset_id, dataset_name, ['csv', 'json', 'parquet', 'avro'][listed] AS file_format, score,
       (row_number() OVER best)::INT AS format_rank, row_number() OVER best = 1 AS is_recommended,
       [e.reason FOR e IN effects IF e.points > 0] AS reasons_for,
       [e.reason FOR e IN effects IF e.points < 0] AS reasons_against
FROM scored WINDOW best AS (PARTITION BY dataset_id ORDER BY score DESC, listed)
"""
