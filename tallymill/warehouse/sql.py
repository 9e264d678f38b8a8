"""DuckDB reference SQL that defines the expected results of the warehouse queries in tests."""

from tallymill.functions.sql import amount, count, day, round_quotient


def _deduplicate_sql(feed: str, id_column: str) -> str:
    return f"""(
        SELECT * FROM {feed} WHERE {id_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY row_no) = 1)"""


WITH_LINES = f"""
WITH customers AS {_deduplicate_sql("stg_customers", "customer_id")},
stores AS {_deduplicate_sql("stg_stores", "store_id")},
products AS (
    SELECT *, regexp_extract(category, '^[^>]*') AS category_l1
    FROM {_deduplicate_sql("stg_products", "product_id")}),
parsed AS (
    SELECT *, {count("quantity")} AS q, {amount("unit_price")}::DECIMAL(20,2) AS p,
           {amount("discount")} AS d, {day("transaction_date")} AS written_date
    FROM stg_sales WHERE transaction_id IS NOT NULL),
lines AS (
    SELECT transaction_id, payment_method, promotion_code, parsed.load_timestamp,
           if(year(written_date) BETWEEN 2020 AND 2025, written_date, NULL) AS sale_date,
           coalesce(strftime(sale_date, '%Y%m%d')::INTEGER, 19000101) AS date_key,
           if(isodow(sale_date) > 5, 'Weekend', 'Weekday') AS day_type,
           customers.customer_id, products.product_id, stores.store_id,
           coalesce('known ' || customers.customer_id, 'unknown') AS buyer,
           coalesce(q, 1) AS quantity, coalesce(p, 0) AS price, coalesce(d, 0) AS discount,
           coalesce(q * p, 0) AS gross, coalesce(q * p - d, 0) AS net,
           coalesce(q, 1) * coalesce({amount("cost")}, 0)::DECIMAL(20,2) AS line_cost
    FROM parsed
    LEFT JOIN customers ON customers.customer_id = parsed.customer_id
    LEFT JOIN products ON products.product_id = parsed.product_id
    LEFT JOIN stores ON stores.store_id = parsed.store_id),
dated AS (SELECT * FROM lines WHERE sale_date IS NOT NULL)
"""

WAREHOUSE_FULL_LOAD = f"""{WITH_LINES}
SELECT 'dates' AS table_name, DATE '2026-01-01' - DATE '2020-01-01' AS row_count,
       NULL::BIGINT AS unknown_rows, NULL::DECIMAL(38,2) AS net_amount
UNION ALL SELECT 'customers', count(*), NULL, NULL FROM customers
UNION ALL SELECT 'products', count(*), NULL, NULL FROM products
UNION ALL SELECT 'stores', count(*), NULL, NULL FROM stores
UNION ALL
SELECT 'sales_facts', count(*),
       count(*) FILTER (sale_date IS NULL OR customer_id || product_id || store_id IS NULL),
       coalesce(sum(net), 0)
FROM lines
UNION ALL
SELECT 'daily_summaries', count(*), count(*) FILTER (sale_date IS NULL OR store_id IS NULL),
       coalesce(sum(net), 0)
FROM (SELECT sale_date, store_id, sum(net) AS net FROM lines GROUP BY ALL)
"""

WAREHOUSE_DATE_DIMENSION = """
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS date_actual,
       isodow(d) AS day_of_week, dayname(d) AS day_name, day(d) AS day_of_month,
       dayofyear(d) AS day_of_year, week(d) AS week_of_year, month(d) AS month_number,
       monthname(d) AS month_name, quarter(d) AS quarter_number, 'Q' || quarter(d) AS quarter_name,
       year(d) AS year_number, isodow(d) > 5 AS is_weekend,
       if(month(d) < 4, year(d) - 1, year(d)) AS fiscal_year,
       (quarter(d) + 2) % 4 + 1 AS fiscal_quarter,
       date_trunc('week', d)::DATE AS week_start_date, week_start_date + 6 AS week_end_date,
       date_trunc('month', d)::DATE AS month_start_date, last_day(d) AS month_end_date,
       date_trunc('quarter', d)::DATE AS quarter_start_date,
       (quarter_start_date + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end_date,
       month_start_date IS NOT DISTINCT FROM
           (SELECT date_trunc('month', max(load_timestamp)) FROM stg_sales) AS is_current_month
FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(d)
"""

CUSTOMER_DIMENSION_WITHOUT_KEYS = f"""{WITH_LINES}
SELECT customer_id, concat(first_name, ' ', last_name) AS full_name, email, phone, gender,
       {day("birth_date")} AS birth_date, city, state, postal_code, country,
       segment AS customer_segment, {day("registration_date")} AS registration_date
FROM customers
"""

PRODUCT_DIMENSION_WITHOUT_KEYS = f"""{WITH_LINES}
SELECT product_id, product_name, category_l1, brand, {amount("price")} AS list_price,
       {amount("cost")} AS standard_cost, {day("launch_date")} AS launch_date,
       description AS product_description
FROM products
"""

STORE_DIMENSION_WITHOUT_KEYS = f"""{WITH_LINES}
SELECT store_id, store_name, store_type, address, city, state, postal_code,
       {count("size_sqft")} AS store_size_sqft, manager AS store_manager,
       {day("opening_date")} AS opening_date
FROM stores
"""

SALES_FACT_WITHOUT_LINE_NUMBERS = f"""{WITH_LINES}
SELECT transaction_id, date_key, customer_id, product_id, store_id, quantity AS quantity_sold,
       price AS unit_price, discount AS discount_amount, gross AS gross_amount, net AS net_amount,
       payment_method, promotion_code
FROM lines
"""

WAREHOUSE_CUSTOMER_HISTORY = """
WITH standing AS (
    SELECT customer_id, load_timestamp::DATE AS effective_date,
           struct_pack(first_name, last_name, email, city, state, postal_code, segment) AS tracked
    FROM stg_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY row_no DESC) = 1),
changes AS (
    SELECT * FROM standing
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY customer_id ORDER BY effective_date))
SELECT customer_id, effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER by_day AS expiry_date,
       lead(effective_date) OVER by_day IS NULL AS is_current, tracked.*
FROM changes WINDOW by_day AS (PARTITION BY customer_id ORDER BY effective_date)
"""

WAREHOUSE_DAILY_STORE_SUMMARY = f"""{WITH_LINES}
SELECT date_key, store_id, count(DISTINCT transaction_id) AS total_transactions,
       count(*) AS total_line_items, count(DISTINCT buyer) AS total_customers,
       sum(quantity)::BIGINT AS total_quantity, sum(gross) AS total_gross_amount,
       sum(discount) AS total_discount_amount, sum(net) AS total_net_amount,
       sum(line_cost) AS total_cost, sum(net) - sum(line_cost) AS total_profit,
       {round_quotient("sum(net)", "count(*)")} AS average_transaction_value,
       {round_quotient("sum(quantity)", "count(*)")} AS average_items_per_transaction
FROM lines GROUP BY ALL
"""

WAREHOUSE_DAILY_ROLLUP = f"""
SELECT strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS date_actual,
       dayname(strptime(date_key::VARCHAR, '%Y%m%d')) AS day_name,
       sum(total_net_amount) AS daily_sales, sum(total_transactions)::BIGINT AS daily_transactions,
       sum(total_customers)::BIGINT AS daily_customers,
       avg(average_transaction_value) AS avg_transaction_value
FROM ({WAREHOUSE_DAILY_STORE_SUMMARY}) WHERE date_key <> 19000101 GROUP BY date_key
"""

VERSION_SALES_WITHOUT_KEYS = f"""{WITH_LINES},
versions AS ({WAREHOUSE_CUSTOMER_HISTORY}),
credits AS (
    SELECT v.customer_id, v.effective_date, net AS loaded, NULL AS current
    FROM lines LEFT JOIN versions v ON v.customer_id = lines.customer_id
     AND load_timestamp::DATE >= effective_date AND load_timestamp::DATE < expiry_date
    UNION ALL
    SELECT v.customer_id, v.effective_date, NULL, net
    FROM lines LEFT JOIN (FROM versions WHERE is_current) v USING (customer_id)
    UNION ALL SELECT customer_id, effective_date, NULL, NULL FROM versions
    UNION ALL SELECT NULL, NULL, NULL, NULL)
SELECT customer_id, effective_date, is_current, segment, state, city,
       count(loaded) AS lines_as_loaded, coalesce(sum(loaded), 0) AS net_as_loaded,
       count(current) AS lines_as_current, coalesce(sum(current), 0) AS net_as_current
FROM credits LEFT JOIN versions USING (customer_id, effective_date) GROUP BY ALL
"""
