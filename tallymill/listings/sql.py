"""DuckDB reference SQL for testing the listing queries."""

from tallymill.functions.sql import (
    NON_SPACE,
    round_quotient,
    strip_whitespace,
    cast_if_matches,
)
from tallymill.listings.fields import HEADERS


def _field_sql(name: str) -> str:
    candidates = [
        f"nullif(max(cell) FILTER (header = '{header}'), '')"
        for header in HEADERS[name]
    ]
    return f"coalesce({', '.join(candidates)}) AS {name}_text"


def _number_sql(expr: str) -> str:
    cleaned = strip_whitespace(f"regexp_replace({expr}, '[₹$,]', '', 'g')")
    number = cast_if_matches(cleaned, r"-?[0-9]+\.?[0-9]*", "DECIMAL(19,10)")
    return f"coalesce({number}, 0)"


WITH_LISTINGS = f"""
WITH readable AS (
    SELECT row_no, listing FROM stg_products
    WHERE if(json_valid(listing), json_type(listing), NULL) = 'OBJECT'),
cells AS (
    SELECT row_no, member.key AS header,
           if(member.type = 'VARCHAR', member.value ->> '$', NULL) AS cell
    FROM readable JOIN LATERAL json_each(listing) AS member ON true
    QUALIFY row_number() OVER (PARTITION BY row_no, member.key ORDER BY member.id DESC) = 1),
texts AS (
    SELECT row_no, {", ".join(map(_field_sql, HEADERS))}
    FROM readable LEFT JOIN cells USING (row_no) GROUP BY row_no),
numbers AS (
    SELECT *, {_number_sql("actual_price_text")} AS actual, {_number_sql("rating_text")} AS rating,
           {_number_sql("coalesce(discounted_price_text, actual_price_text)")} AS discounted,
           trunc({_number_sql("rating_count_text")})::BIGINT AS total_ratings
    FROM texts),
listings AS (
    SELECT *, coalesce(name_text, 'Product ' || row_no) AS product_name,
           coalesce(category_text, 'Unknown') AS category,
           actual::DECIMAL(12,2) AS actual_price, rating::DECIMAL(12,1) AS average_rating,
           if(actual > 0, {round_quotient("(actual - discounted) * 100", "actual", 1)}, 0)
               AS discount_percentage,
           CASE WHEN rating >= 4.5 THEN 'excellent' WHEN rating >= 4 THEN 'very_good'
                WHEN rating >= 3.5 THEN 'good' WHEN rating >= 3 THEN 'average'
                ELSE 'poor' END AS rating_category
    FROM numbers)
"""


def _top_five_sql(name: str, condition: str, sort_column: str) -> str:
    return f"""
    SELECT '{name}' AS list_name, row_number() OVER (ORDER BY {sort_column} DESC, row_no) AS place,
           row_no, actual_price, discount_percentage, average_rating, total_ratings
    FROM listings WHERE {condition} QUALIFY place <= 5"""


PRODUCT_DOCUMENT_IMPORT = f"""{WITH_LISTINGS}
SELECT printf('PROD_%06d', row_no) AS doc_id, product_name, category,
       coalesce(description_text, 'Description for ' || product_name) AS description,
       struct_pack(actual_price, discounted_price := discounted::DECIMAL(12,2),
                   discount_amount := (actual - discounted)::DECIMAL(12,2), discount_percentage,
                   has_discount := actual > discounted) AS pricing,
       struct_pack(average_rating, total_ratings, rating_category) AS ratings,
       struct_pack(premium := actual >= 100, highly_rated := rating >= 4,
                   popular := total_ratings >= 50, on_sale := actual > discounted) AS analytics
FROM listings
"""

LISTING_CATEGORY_PRICES = f"""{WITH_LISTINGS}
SELECT category, count(*) AS product_count, avg(actual_price) AS avg_price,
       avg(average_rating) AS avg_rating,
       row_number() OVER (ORDER BY {round_quotient("sum(actual_price)", "count(*)", 12)} DESC, category)
           AS price_rank,
       row_number() OVER (ORDER BY count(*) DESC, category) AS count_rank
FROM listings GROUP BY category
"""

LISTING_DISTRIBUTION = f"""{WITH_LISTINGS},
ranged AS (
    SELECT *, CASE WHEN actual_price < 25 THEN 'Under $25' WHEN actual_price < 50 THEN '$25-$50'
                   WHEN actual_price < 100 THEN '$50-$100' WHEN actual_price < 200 THEN '$100-$200'
                   ELSE 'Over $200' END AS price_range
    FROM listings)
SELECT facet, bucket, count(*) AS product_count,
       count(*) FILTER (discount_percentage > 0) AS products_on_sale,
       min(actual_price) AS min_price, max(actual_price) AS max_price,
       avg(actual_price) AS avg_price, avg(average_rating) AS avg_rating,
       avg(discount_percentage) AS avg_discount, sum(total_ratings)::BIGINT AS total_reviews
FROM (SELECT *, unnest(['all', 'price_range', 'rating_category']) AS facet,
             unnest(['all', price_range, rating_category]) AS bucket
      FROM ranged)
GROUP BY ALL
"""

LISTING_LEADING_WORDS = f"""{WITH_LISTINGS}
SELECT split_part(product_name, ' ', 1) AS first_word, count(*) AS product_count,
       avg(actual_price) AS avg_price
FROM listings GROUP BY ALL HAVING product_count >= 10
ORDER BY product_count DESC, first_word LIMIT 10
"""

_IS_PREMIUM = "actual_price >= 100 AND average_rating >= 4 AND total_ratings >= 50"

LISTING_TOP_PICKS = f"""{WITH_LISTINGS}
{_top_five_sql("expensive", "actual_price > 100", "actual_price")}
UNION ALL {_top_five_sql("highly_rated", "average_rating >= 4.5", "average_rating")}
UNION ALL {_top_five_sql("discounted", "discount_percentage > 20", "discount_percentage")}
UNION ALL {_top_five_sql("premium", _IS_PREMIUM, "actual_price")}
"""

LISTING_TEXT_SEARCH = rf"""{WITH_LISTINGS},
words AS (
    SELECT row_no, product_name, unnest(regexp_extract_all(
        concat_ws(' ', name_text, description_text, category_text), '[\pL\p{{Nd}}]+')) AS word
    FROM listings)
SELECT lower(word) AS term, row_no, product_name, count(*) AS hits
FROM words WHERE term IN ('wireless', 'bluetooth', 'phone') GROUP BY ALL
"""

LISTING_FIELD_INVENTORY = f"""{WITH_LISTINGS}
SELECT header, count(*) AS documents,
       count(*) FILTER (regexp_matches(cell, '{NON_SPACE}')) AS filled,
       filled * 100 / (SELECT count(*) FROM readable) AS fill_percent
FROM cells GROUP BY header
"""
