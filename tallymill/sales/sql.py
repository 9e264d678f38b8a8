"""DuckDB reference SQL that computes the expected results of the sales queries in tests."""

from tallymill.functions.sql import count, round_quotient
from tallymill.warehouse.sql import WITH_LINES


def _growth(current: str, previous: str) -> str:
    growth = round_quotient(f"({current} - {previous}) * 100", previous)
    return f"if({previous} > 0, {growth}::DOUBLE, NULL)"


SALES_MONTHLY_TREND = f"""{WITH_LINES}
SELECT year(sale_date) AS year_number, month(sale_date) AS month_number,
       monthname(sale_date) AS month_name, sum(net) AS total_sales,
       count(DISTINCT buyer) AS unique_customers,
       count(DISTINCT transaction_id) AS total_transactions, avg(net) AS avg_transaction_value
FROM dated GROUP BY ALL
"""

SALES_DAILY_TREND = f"""{WITH_LINES},
days AS (
    SELECT sale_date AS date_actual, day_type, sum(net) AS daily_revenue,
           count(DISTINCT transaction_id) AS daily_transactions,
           count(DISTINCT buyer) AS daily_customers
    FROM dated GROUP BY ALL),
weeks AS (
    SELECT *, sum(daily_revenue) OVER seven AS total, count(*) OVER seven AS size,
           lag(daily_revenue, 7) OVER (ORDER BY date_actual) AS earlier
    FROM days WINDOW seven AS (ORDER BY date_actual ROWS 6 PRECEDING))
SELECT * EXCLUDE (total, size, earlier), {round_quotient("total", "size")}::DOUBLE AS rolling_7day_avg,
       earlier AS same_day_last_week, {_growth("daily_revenue", "earlier")} AS week_over_week_growth
FROM weeks
"""

SALES_WEEKEND_SPLIT = f"""{WITH_LINES}
SELECT day_type, count(DISTINCT transaction_id) AS transactions, sum(net) AS total_sales,
       avg(net) AS avg_transaction_value, count(DISTINCT buyer) AS unique_customers
FROM dated GROUP BY ALL
"""

PRODUCT_MONTHLY_GROWTH = f"""{WITH_LINES},
months AS (
    SELECT product_name, category_l1, brand, year(sale_date) AS year_number,
           month(sale_date) AS month_number, sum(net) AS monthly_revenue,
           sum(quantity)::BIGINT AS monthly_quantity
    FROM dated JOIN products USING (product_id) GROUP BY ALL),
paired AS (
    SELECT *, lag(monthly_revenue) OVER by_month AS previous_month_revenue,
           lag(monthly_quantity) OVER by_month AS previous_quantity
    FROM months WINDOW by_month AS (
        PARTITION BY product_name, category_l1, brand ORDER BY year_number, month_number))
SELECT * EXCLUDE (previous_quantity),
       {_growth("monthly_revenue", "previous_month_revenue")} AS revenue_growth_percent,
       {_growth("monthly_quantity", "previous_quantity")} AS quantity_growth_percent
FROM paired WHERE previous_quantity IS NOT NULL
"""

SALES_BY_PRODUCT = f"""{WITH_LINES}
SELECT product_name, category_l1, brand, sum(quantity)::BIGINT AS total_quantity,
       sum(net) AS total_revenue, count(DISTINCT buyer) AS unique_customers
FROM lines JOIN products USING (product_id) GROUP BY ALL
"""

SALES_BY_CATEGORY = f"""{WITH_LINES}
SELECT category_l1, count(DISTINCT product_id) AS product_count, sum(net) AS category_revenue,
       sum(quantity)::BIGINT AS category_quantity, avg(lines.price) AS avg_selling_price
FROM lines JOIN products USING (product_id) GROUP BY ALL
"""

SALES_BY_CUSTOMER_SEGMENT = f"""{WITH_LINES}
SELECT segment AS customer_segment, count(DISTINCT customer_id) AS customer_count,
       sum(net) AS total_spent, avg(net) AS avg_transaction_value,
       sum(quantity)::BIGINT AS total_items_purchased
FROM lines JOIN customers USING (customer_id) GROUP BY ALL
"""

SALES_BY_CUSTOMER_CITY = f"""{WITH_LINES}
SELECT state, city, count(DISTINCT customer_id) AS customer_count, sum(net) AS total_revenue,
       avg(net) AS avg_customer_value
FROM lines JOIN customers USING (customer_id) GROUP BY ALL
"""

SALES_BY_PAYMENT_METHOD = f"""{WITH_LINES}
SELECT payment_method, count(DISTINCT transaction_id) AS transaction_count,
       sum(net) AS total_amount, avg(net) AS avg_transaction_value,
       sum(discount) AS total_discounts
FROM lines WHERE payment_method IS NOT NULL GROUP BY ALL
"""

SALES_BY_STORE = f"""{WITH_LINES}
SELECT store_id, store_name, city, state, sum(net) AS total_sales,
       count(DISTINCT transaction_id) AS total_transactions,
       count(DISTINCT buyer) AS unique_customers, avg(net) AS avg_transaction_value,
       sum(net)::DOUBLE / nullif(max({count("size_sqft")}), 0) AS sales_per_sqft
FROM lines JOIN stores USING (store_id) GROUP BY ALL
"""

STORE_EFFICIENCY_RANKING = f"""{WITH_LINES},
totals AS (
    SELECT store_id, store_name, nullif({count("size_sqft")}, 0) AS size, sum(net) AS revenue,
           count(DISTINCT transaction_id) AS transactions, count(DISTINCT buyer) AS buyers,
           count(*) AS line_count, count(DISTINCT sale_date) AS trading_days
    FROM dated JOIN stores USING (store_id) GROUP BY ALL)
SELECT store_id, store_name, revenue AS total_revenue, transactions AS total_transactions,
       buyers AS unique_customers,
       {round_quotient("revenue", "line_count")}::DOUBLE AS avg_transaction_value,
       {round_quotient("revenue", "size")}::DOUBLE AS revenue_per_sqft,
       {round_quotient("buyers", "trading_days", 1)}::DOUBLE AS customers_per_day,
       {round_quotient("revenue", "trading_days")}::DOUBLE AS revenue_per_day,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       rank() OVER (ORDER BY {round_quotient("revenue", "size", 12)} DESC NULLS LAST) AS efficiency_rank,
       rank() OVER (ORDER BY {round_quotient("revenue", "line_count", 12)} DESC) AS aov_rank,
       CASE WHEN revenue_rank <= 3 THEN 'Top Performer' WHEN revenue_rank <= 7 THEN 'Above Average'
            ELSE 'Needs Improvement' END AS performance_category
FROM totals
"""

PROMOTION_LIFT = f"""{WITH_LINES},
plain AS (SELECT * FROM lines WHERE coalesce(promotion_code, '') = ''),
codes AS (
    SELECT promotion_code, count(DISTINCT transaction_id) AS transactions,
           count(DISTINCT buyer) AS unique_customers, sum(discount) AS total_discount,
           sum(net) AS net_revenue, sum(gross) AS gross, count(*) AS n,
           (SELECT sum(net) FROM plain) AS plain_net, (SELECT count(*) FROM plain) AS plain_n
    FROM lines WHERE promotion_code <> '' GROUP BY promotion_code)
SELECT * EXCLUDE (gross, n, plain_net, plain_n),
       {round_quotient("total_discount", "n")}::DOUBLE AS avg_discount,
       {round_quotient("net_revenue", "n")}::DOUBLE AS avg_value,
       {round_quotient("plain_net", "plain_n")}::DOUBLE AS baseline_avg_value,
       {round_quotient("total_discount * 100", "gross")}::DOUBLE AS discount_rate_percent,
       {round_quotient("(net_revenue * plain_n - plain_net * n) * 100", "plain_net * n")}::DOUBLE
           AS lift_percent,
       {round_quotient("net_revenue", "total_discount")}::DOUBLE AS revenue_per_discount
FROM codes
"""

CUSTOMER_RFM_CLASSES = f"""{WITH_LINES},
figures AS (
    SELECT customer_id, segment, DATE '2025-07-01' - max(sale_date) AS idle,
           count(DISTINCT sale_date) AS visits, sum(net) AS spent
    FROM dated JOIN customers USING (customer_id) GROUP BY ALL),
scores AS (
    SELECT *, 1 + len(list_filter([7, 14, 30, 60], lambda most: idle <= most)) AS r,
           least(visits, 5) AS f,
           1 + len(list_filter([500, 1000, 2000, 5000], lambda low: spent >= low)) AS m
    FROM figures)
SELECT customer_id, segment AS customer_segment, idle AS days_since_last_purchase,
       visits AS purchase_frequency, spent AS total_spent,
       r AS recency_score, f AS frequency_score, m AS monetary_score,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f <= 2 THEN 'New Customers'
            WHEN r <= 2 AND f >= 3 THEN 'At Risk'
            WHEN r <= 2 THEN 'Lost Customers' ELSE 'Standard' END AS customer_classification
FROM scores
"""

CUSTOMER_BEHAVIOUR_SEGMENTS = f"""{WITH_LINES}
SELECT *, {round_quotient("total_spent", "total_purchases")} AS avg_order_value,
       CASE WHEN total_spent > 500 AND total_purchases > 10 THEN 'High Value'
            WHEN total_spent > 200 AND total_purchases > 5 THEN 'Medium Value'
            WHEN DATE '2025-07-01' - last_purchase_date < 30 THEN 'Recent'
            ELSE 'Low Value' END AS behaviour_segment
FROM (SELECT customer_id, max(sale_date) AS last_purchase_date,
             count(DISTINCT transaction_id) AS total_purchases, sum(net) AS total_spent
      FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL)
"""

CUSTOMER_COHORT_RETENTION = f"""{WITH_LINES},
purchases AS (
    SELECT customer_id, sale_date, min(sale_date) OVER (PARTITION BY customer_id) AS first_day
    FROM dated WHERE customer_id IS NOT NULL),
aged AS (
    SELECT customer_id, date_trunc('month', first_day)::DATE AS cohort_month,
           date_diff('month', first_day, sale_date) - (day(sale_date) < day(first_day))::INT AS age
    FROM purchases),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM aged GROUP BY ALL)
SELECT cohort_month, age AS months_since_first_purchase, cohort_size,
       count(DISTINCT customer_id) AS customers_active,
       {round_quotient("count(DISTINCT customer_id) * 100", "cohort_size")}::DOUBLE AS retention_rate
FROM aged JOIN sizes USING (cohort_month) WHERE age <= 12 GROUP BY cohort_month, age, cohort_size
"""

CHURN_OUTCOMES = f"""{WITH_LINES}
SELECT customer_id, min(age) FILTER (age >= 0) AS days_since_last_purchase,
       count(*) FILTER (age BETWEEN -90 AND -1) = 0 AS churned
FROM (SELECT customer_id, DATE '2025-04-01' - sale_date AS age FROM dated)
WHERE customer_id IS NOT NULL GROUP BY ALL HAVING max(age) >= 0
"""

ACTUAL_AND_BASELINE_REVENUE = f"""{WITH_LINES},
horizon AS (
    SELECT DATE '2025-06-03' + ahead::INT AS forecast_date,
           DATE '2025-05-27' + (ahead % 7)::INT AS baseline_date
    FROM range(28) AS days(ahead))
SELECT forecast_date,
       (SELECT coalesce(sum(net), 0) FROM dated WHERE sale_date = forecast_date) AS actual_revenue,
       (SELECT coalesce(sum(net), 0) FROM dated WHERE sale_date = baseline_date) AS baseline_revenue
FROM horizon
"""

EXACT_CUSTOMERS_PER_PERIOD = f"""{WITH_LINES},
periods AS (
    SELECT customer_id, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([written_date, date_trunc('month', written_date)::DATE,
                   date_trunc('year', written_date)::DATE, NULL]) AS period_start
    FROM parsed WHERE year(written_date) BETWEEN 2020 AND 2025)
SELECT grain, period_start, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM periods GROUP BY ALL
"""

SALES_KEY_SKEW = """
WITH cells AS (
    SELECT unnest(['transaction_id', 'customer_id', 'product_id', 'store_id']) AS key_column,
           unnest([transaction_id, customer_id, product_id, store_id]) AS id
    FROM stg_sales),
sizes AS (SELECT key_column, id, count(*) AS n FROM cells GROUP BY ALL)
SELECT key_column, count(*) AS distinct_keys, min(n) AS min_rows, max(n) AS max_rows,
       avg(n) AS avg_rows, first(id ORDER BY n DESC, id NULLS LAST) AS top_key,
       max(n) / sum(n) AS top_share, max(n) / avg(n) AS skew_ratio,
       min(n) / max(n) AS balance_ratio
FROM sizes GROUP BY ALL
"""

HOLIDAY_SALES_CALENDAR = f"""{WITH_LINES},
days AS (
    SELECT d::DATE AS date_actual, count(sale_date) AS line_count,
           coalesce(sum(net), 0) AS net_sales,
           CASE strftime(d, '%m-%d') WHEN '01-01' THEN 'New Year' WHEN '05-01' THEN 'May Day'
                                     WHEN '12-25' THEN 'Christmas Day' END AS holiday_name
    FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS series(d)
    LEFT JOIN dated ON sale_date = d::DATE GROUP BY d)
SELECT date_actual, holiday_name IS NOT NULL AS is_holiday, holiday_name, line_count, net_sales,
       usual_sales, if(usual_sales > 0, net_sales / usual_sales, NULL) AS sales_ratio
FROM (
    SELECT *, (
        SELECT avg(other.net_sales) FROM days other
        WHERE days.holiday_name IS NOT NULL AND other.holiday_name IS NULL AND other.line_count > 0
          AND days.date_actual - other.date_actual IN (7, 14, 21, 28)) AS usual_sales
    FROM days)
"""

PRODUCT_ABC_CLASSES = f"""{WITH_LINES},
earning AS (
    SELECT product_id, sum(coalesce(q * p - d, 0)) AS revenue FROM parsed
    WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS so_far,
           sum(revenue) OVER () AS total
    FROM earning WINDOW best AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, revenue_rank, so_far / total AS cumulative_share,
       CASE WHEN (so_far - revenue) * 5 < total * 4 THEN 'A'
            WHEN (so_far - revenue) * 20 < total * 19 THEN 'B' ELSE 'C' END AS product_class
FROM ranked
"""
