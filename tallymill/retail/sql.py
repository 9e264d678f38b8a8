"""DuckDB reference SQL that gives the expected results of the retail queries in tests."""

from tallymill.functions.sql import day, finite_or_null, round_quotient

WITH_LINES = f"""
WITH lines AS (
    SELECT *, coalesce({round_quotient("profit_amount * 100", "sales_amount")}, 0) AS margin,
           coalesce(ship_date - order_date, 0) AS days_to_ship
    FROM (SELECT * REPLACE ({day("order_date")} AS order_date, {day("ship_date")} AS ship_date)
          FROM retail_orders))
"""

_VOLUME_AGGREGATES = """count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(sales_amount) AS total_sales, sum(profit_amount) AS total_profit"""
_KPI_AGGREGATES = f"{_VOLUME_AGGREGATES}, {round_quotient('sum(margin)', 'count(*)')}::DOUBLE AS avg_profit_margin"

RETAIL_MONTHLY_SUMMARY = f"""{WITH_LINES}
SELECT date_trunc('month', order_date)::DATE AS month_start, {_VOLUME_AGGREGATES},
       avg(margin) AS avg_profit_margin
FROM lines GROUP BY ALL
"""

RETAIL_CATEGORY_PERFORMANCE = f"""{WITH_LINES}
SELECT category, count(*) AS total_orders, sum(sales_amount) AS total_sales,
       sum(profit_amount) AS total_profit, avg(margin) AS avg_margin,
       avg(days_to_ship) AS avg_shipping_days
FROM lines GROUP BY ALL
"""

RETAIL_TOP_CUSTOMERS = """
SELECT customer_name, segment, sales_region, count(*) AS total_orders,
       sum(sales_amount) AS total_sales, avg(sales_amount) AS avg_order_value,
       sum(profit_amount) AS total_profit
FROM retail_orders GROUP BY ALL
"""

RETAIL_BUSINESS_REPORT = f"""{WITH_LINES}
SELECT 'total' AS section, NULL::VARCHAR AS label, {_KPI_AGGREGATES} FROM lines
UNION ALL SELECT 'region', sales_region, {_KPI_AGGREGATES} FROM lines GROUP BY sales_region
UNION ALL (
    SELECT 'top_product', product_name, {_KPI_AGGREGATES} FROM lines GROUP BY product_name
    ORDER BY total_sales DESC NULLS LAST, product_name NULLS LAST LIMIT 5)
"""

RETAIL_CUSTOMER_DECILES = """
SELECT *,
       row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_name NULLS LAST)
           AS sales_rank,
       ntile(10) OVER (ORDER BY total_sales NULLS FIRST, customer_name DESC NULLS FIRST) AS decile
FROM (SELECT customer_name, sum(sales_amount) AS total_sales FROM retail_orders GROUP BY ALL)
"""

RETAIL_LINE_MOVING_AVERAGE = f"""{WITH_LINES}
SELECT row_id, order_date, sales_amount, lag(sales_amount) OVER by_date AS previous_sales,
       avg(sales_amount) OVER (by_date ROWS 6 PRECEDING) AS moving_average
FROM lines WINDOW by_date AS (ORDER BY order_date NULLS LAST, row_id)
"""

RETAIL_HIGH_VALUE_CUSTOMERS = """
SELECT customer_id, sum(sales_amount) AS total_sales
FROM retail_orders GROUP BY ALL HAVING total_sales > 1000
"""

RETAIL_EXPORT_OVERVIEW = f"""{WITH_LINES}
SELECT count(*) AS line_count, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, sum(sales_amount) AS total_sales,
       sum(profit_amount) AS total_profit, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT product_id) AS product_count
FROM lines
"""

RETAIL_MEASURE_SUMMARY = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT unnest(['sales_amount', 'quantity', 'discount_rate', 'profit_amount']) AS column_name,
             unnest([sales_amount, quantity, {finite_or_null("discount_rate")}, profit_amount]) AS x
      FROM retail_orders)
GROUP BY ALL
"""

STAR_FACTS_WITHOUT_KEYS = f"""{WITH_LINES}
SELECT row_id,
       if(customer_id IS NULL, NULL,
          first_value(customer_name) OVER (PARTITION BY customer_id ORDER BY row_id))
           AS customer_name,
       if(product_id IS NULL, NULL,
          first_value(product_name) OVER (PARTITION BY product_id ORDER BY row_id)) AS product_name,
       strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
       strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
       (quarter(order_date) + 1) % 4 + 1 AS fiscal_quarter, ship_date - order_date AS ship_days,
       sales_amount, sales_amount - profit_amount AS cost_amount
FROM lines
WHERE order_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount + profit_amount IS NOT NULL
"""
