"""DuckDB reference SQL that computes the expected results for campaign query tests."""

from tallymill.functions.sql import finite_or_null

WITH_PROFILES = f"""
WITH profiles AS (
    SELECT *, 2024 - year_birth AS age,
           [mnt_wines, mnt_fruits, mnt_meat_products, mnt_fish_products, mnt_sweet_products,
            mnt_gold_prods] AS amounts,
           coalesce(list_sum(amounts), 0)::BIGINT AS spending,
           CASE WHEN income > 75000 THEN if(spending > 1000, 'Premium', 'High-Income')
                WHEN income > 40000 THEN 'Middle-Income' ELSE 'Budget' END AS segment
    FROM (SELECT * REPLACE ({finite_or_null("income")} AS income) FROM campaign_customers))
"""


def _population_shares_sql(facets: str, labels: str) -> str:
    return f"""{WITH_PROFILES}
    SELECT facet, label, count(*) AS customers,
           count(*) * 100 / (SELECT count(*) FROM profiles) AS share_percent,
           sum(coalesce(income, 0)) AS total_income, avg(coalesce(income, 0)) AS avg_income
    FROM (SELECT unnest(['all', {facets}]) AS facet, unnest(['all', {labels}]) AS label, income
          FROM profiles)
    WHERE label IS NOT NULL GROUP BY facet, label"""


CUSTOMER_SEGMENT_ETL = f"""{WITH_PROFILES}
SELECT person_id, age, spending AS purchase_amount,
       if(spending > 300, 'High Value', 'Regular') AS customer_segment,
       CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle' ELSE 'Senior' END AS age_group
FROM profiles
"""

CAMPAIGN_EDUCATION_INCOME = f"""{WITH_PROFILES}
SELECT education, count(income) AS income_count, avg(income) AS income_mean,
       stddev_samp(income) AS income_std, min(income) AS income_min,
       quantile_cont(income, 0.25) AS income_q1, quantile_cont(income, 0.5) AS income_median,
       quantile_cont(income, 0.75) AS income_q3, max(income) AS income_max, avg(age) AS age_mean
FROM profiles WHERE education IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_INCOME_PIVOT = f"""{WITH_PROFILES}
SELECT education, avg(income) FILTER (segment = 'Premium') AS premium,
       avg(income) FILTER (segment = 'High-Income') AS high_income,
       avg(income) FILTER (segment = 'Middle-Income') AS middle_income,
       avg(income) FILTER (segment = 'Budget') AS budget
FROM profiles WHERE education IS NOT NULL AND income IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_ROLLING_INCOME = f"""{WITH_PROFILES}
SELECT person_id, income,
       avg(income) OVER (ORDER BY income NULLS LAST, person_id ROWS 99 PRECEDING)
           AS rolling_income_avg
FROM profiles
"""

CAMPAIGN_POPULATION_SHARES = _population_shares_sql(
    "'education', 'segment'", "education, segment"
)

CAMPAIGN_HOUSEHOLD_SHARES = _population_shares_sql(
    "'marital_status', 'birth_decade'",
    "marital_status, floor(year_birth / 10)::BIGINT * 10 || 's'",
)

CAMPAIGN_AUDIENCE_FILTERS = f"""{WITH_PROFILES},
scored AS (SELECT *, income / 1000 + age / 10 AS value_score FROM profiles)
SELECT 'working_affluent' AS audience, person_id, income, age, value_score
FROM scored WHERE income > 60000 AND age BETWEEN 25 AND 55
UNION ALL SELECT 'wealthy_graduates', person_id, income, age, value_score
FROM scored WHERE income > 75000 AND education = 'Graduation'
UNION ALL SELECT 'advanced_degrees', person_id, income, age, value_score
FROM scored WHERE income > 50000 AND education IN ('PhD', 'Master')
"""
