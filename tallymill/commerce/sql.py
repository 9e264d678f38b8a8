"""DuckDB reference SQL that computes the expected results for the commerce query tests."""

from tallymill.functions.sql import amount, day, finite_or_null, round_quotient

WITH_SOURCES = f"""
WITH web AS (
    SELECT * REPLACE ({day("transaction_date")} AS transaction_date,
                      {amount("total_amount", signed=True)} AS total_amount)
    FROM web_transactions),
retail AS (
    SELECT * REPLACE ({day("order_date")} AS order_date, {day("ship_date")} AS ship_date,
                      {finite_or_null("discount_rate")} AS discount_rate)
    FROM retail_orders),
catalogue AS (
    SELECT product_id, product_name, category, brand, {amount("price")} AS price,
           {day("launch_date")} AS launch_date
    FROM stg_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1),
products AS (SELECT * EXCLUDE (launch_date) FROM catalogue),
purchases AS (
    SELECT * FROM (
        SELECT customer_id, transaction_date AS bought_on, total_amount AS amount FROM web
        UNION ALL SELECT customer_id, order_date, sales_amount FROM retail)
    WHERE customer_id IS NOT NULL)
"""


def _scores(dataset: str, key_column: str, numeric_columns: str) -> str:
    ratios = {
        "completeness": ("sum(list_count(cells))", "sum(len(cells))"),
        "uniqueness": (f"count(DISTINCT {key_column})", "count(*)"),
        "validity": (
            "sum(len(list_filter(numbers, lambda x: x >= 0)))",
            "sum(len(numbers))",
        ),
    }
    scores = [
        f"coalesce({round_quotient(*ratio, 4)}, 0) AS {name}"
        for name, ratio in ratios.items()
    ]
    return f"""
    SELECT '{dataset}' AS dataset, {", ".join(scores)}
    FROM (SELECT {key_column}, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells, [{numeric_columns}] AS numbers
          FROM {dataset})"""


def _quintile_sql(column: str) -> str:
    """Build SQL for 1 plus the number of interpolated quintile boundaries below a value.

    Both sides of the comparison are scaled by 5 to keep the interpolation exact.
    """
    scaled_index = f"(len({column}s) - 1) * k"
    lower = f"{column}s[{scaled_index} // 5 + 1]"
    upper = f"{column}s[({scaled_index} + 4) // 5 + 1]"
    boundary = f"{lower} * 5 + ({upper} - {lower}) * ({scaled_index} % 5)"
    return f"""1 + len(list_filter(
        (SELECT list_transform([1, 2, 3, 4], lambda k: {boundary})
         FROM (SELECT list({column} ORDER BY {column}) AS {column}s FROM placed)),
        lambda edge: edge < {column} * 5))"""


DATASET_QUALITY_GATE = f"""{WITH_SOURCES},
scores AS (
    {_scores("web", "transaction_id", "quantity, unit_price, total_amount")}
    UNION ALL
    {_scores("retail", "row_id", "row_id, sales_amount, quantity, discount_rate, profit_amount")}
    UNION ALL
    {_scores("products", "product_id", "price")}),
metrics AS (
    SELECT dataset, unnest(['completeness', 'uniqueness', 'validity', 'overall_quality']) AS metric,
           unnest([completeness, uniqueness, validity,
                   {round_quotient("completeness + uniqueness + validity", "3", 4)}]) AS metric_value,
           unnest([0.95, 0.99, 0.9, 0.9])::DECIMAL(10,4) AS threshold,
           completeness >= 0.95 AND uniqueness >= 0.99 AND validity >= 0.9 AS passed
    FROM scores)
SELECT * EXCLUDE (passed), if(metric_value >= threshold, 'PASS', 'FAIL') AS status,
       passed AS dataset_passed, avg(passed::INT) OVER () >= 0.8 AS gate_passed
FROM metrics
"""

PRODUCT_REFERENTIAL_INTEGRITY = f"""
SELECT count(*) AS total_products, count(*) - count(known) AS missing_product_count,
       coalesce({round_quotient("count(known)", "count(*)", 4)}, 0) AS score
FROM (SELECT DISTINCT product_id FROM web_transactions)
LEFT JOIN (SELECT DISTINCT product_id AS known FROM stg_products) ON product_id = known
"""

CUSTOMER_360 = f"""{WITH_SOURCES},
figures AS (
    SELECT customer_id, count(amount) AS total_orders, coalesce(sum(amount), 0) AS total_spent,
           {round_quotient("sum(amount)", "count(amount)")} AS avg_order_value,
           min(bought_on) AS first_order_date, max(bought_on) AS last_order_date,
           DATE '2025-07-01' - max(bought_on) AS days_since_last_order
    FROM purchases GROUP BY ALL HAVING count(bought_on) > 0),
placed AS (SELECT *, row_number() OVER (ORDER BY total_orders, customer_id) AS place FROM figures),
scored AS (
    SELECT * EXCLUDE (place), 6 - ({_quintile_sql("days_since_last_order")}) AS recency_score,
           {_quintile_sql("place")} AS frequency_score, {_quintile_sql("total_spent")} AS monetary_score
    FROM placed)
SELECT * EXCLUDE (digits),
       CASE WHEN digits >= '544' THEN 'Champions' WHEN digits >= '334' THEN 'Loyal Customers'
            WHEN digits >= '244' THEN 'Potential Loyalists' WHEN digits >= '144' THEN 'At Risk'
            ELSE 'Lost Customers' END AS customer_segment
FROM (SELECT *, concat(recency_score, frequency_score, monetary_score) AS digits FROM scored)
"""

CUSTOMER_ANALYTICS_UPSERT = f"""{WITH_SOURCES},
runs AS (
    SELECT *, if(bought_on < DATE '2025-01-01', DATE '2025-01-01', DATE '2025-07-01') AS run_date
    FROM purchases WHERE bought_on < DATE '2025-07-01')
SELECT customer_id, count(amount) AS total_orders, coalesce(sum(amount), 0) AS total_spent,
       max(bought_on) AS last_order_date, max(run_date) - max(bought_on) AS days_since_last_order,
       min(run_date) AS created_on, max(run_date) AS updated_on
FROM runs GROUP BY ALL
"""

WEB_PRODUCT_PERFORMANCE = f"""{WITH_SOURCES}
SELECT product_id, products.category,
       CASE WHEN price > 500 THEN 'Luxury' WHEN price > 100 THEN 'Premium'
            WHEN price > 25 THEN 'Mid-range' WHEN price > 0 THEN 'Budget' END AS price_tier,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
       coalesce(sum(total_amount), 0) AS total_revenue,
       {round_quotient("sum(total_amount)", "count(total_amount)")} AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers,
       {round_quotient("coalesce(sum(total_amount), 0)", "count(DISTINCT customer_id)")}
           AS revenue_per_customer
FROM web JOIN products USING (product_id) WHERE products.category IS NOT NULL GROUP BY ALL
"""

CUSTOMER_SEGMENT_INSIGHTS = f"""
SELECT *, row_number() OVER (ORDER BY segment_revenue DESC, customer_segment) = 1 AS is_top,
       CASE WHEN customer_segment = 'Champions' AND share_percent < 20 THEN 'customer_retention'
            WHEN customer_segment = 'At Risk' AND share_percent > 25 THEN 'customer_winback'
       END AS recommendation
FROM (SELECT customer_segment, count(*) AS customer_count,
             count(*) * 100 / sum(count(*)) OVER () AS share_percent,
             sum(total_spent) AS segment_revenue, avg(total_spent) AS avg_customer_value,
             avg(total_orders) AS avg_orders_per_customer
      FROM ({CUSTOMER_360}) GROUP BY customer_segment)
"""


def _drift_sql(column: str, is_categorical: bool) -> str:
    count_template = "{}" if is_categorical else "sum({}) OVER (ORDER BY value)"
    baseline, recent = (
        f"{count_template.format(side)} / nullif(sum({side}) OVER (), 0)"
        for side in "ab"
    )
    return f"""
    SELECT '{column}' AS column_name,
           (SELECT avg(({column} IS NULL)::INT) FROM sides WHERE NOT recent) AS baseline_null_share,
           (SELECT avg(({column} IS NULL)::INT) FROM sides WHERE recent) AS recent_null_share,
           {"sum(gap) / 2" if is_categorical else "max(gap)"} AS distance,
           {"count(*) FILTER (a = 0)" if is_categorical else "NULL::BIGINT"} AS new_values
    FROM (
        SELECT a, abs({baseline} - {recent}) AS gap
        FROM (SELECT {column} AS value, count_if(NOT recent) AS a, count_if(recent) AS b
              FROM sides WHERE {column} IS NOT NULL GROUP BY value))"""


_DRIFT_QUERIES = [
    *[_drift_sql(name, False) for name in ("quantity", "unit_price", "total_amount")],
    *[
        _drift_sql(name, True)
        for name in ("status", "category", "sales_region", "payment_method")
    ],
]

WEB_DATA_DRIFT = f"""{WITH_SOURCES},
sides AS (SELECT *, coalesce(transaction_date >= '2025-06-01', false) AS recent FROM web)
SELECT *, coalesce(greatest(distance, abs(baseline_null_share - recent_null_share)) > 0.1, false)
           AS drifted
FROM ({" UNION ALL ".join(_DRIFT_QUERIES)})
"""
