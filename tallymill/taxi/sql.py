"""DuckDB reference SQL that produces the expected results for the taxi query tests."""

from tallymill.functions.sql import finite_or_null, time
from tallymill.sources.schemas import TABLE_SCHEMAS

_COLUMNS = TABLE_SCHEMAS["taxi_trips"]
_FINITE_COLUMN_EXPRS = [
    f"{finite_or_null(name)} AS {name}"
    for name, dtype in _COLUMNS.items()
    if dtype == "double"
]

WITH_TRIPS = f"""
WITH recorded AS (
    SELECT * REPLACE ({", ".join(_FINITE_COLUMN_EXPRS)}),
           {time("tpep_pickup_datetime")} AS pickup_datetime,
           {time("tpep_dropoff_datetime")} AS dropoff_datetime,
           hour(pickup_datetime) AS pickup_hour,
           date_diff('second', pickup_datetime, dropoff_datetime) / 60 AS duration
    FROM taxi_trips),
clean AS (
    SELECT * FROM recorded
    WHERE trip_distance > 0 AND trip_distance < 50 AND fare_amount > 0 AND fare_amount < 200
      AND total_amount > 0 AND total_amount < 300 AND passenger_count BETWEEN 1 AND 6
      AND fare_amount / trip_distance < 50 AND duration > 1 AND duration < 120)
"""


def _column_profile_sql(name: str, dtype: str) -> str:
    numeric_expr, text_expr = (
        ("NULL::DOUBLE", name)
        if dtype == "string"
        else (f"{name}::DOUBLE", "NULL::TEXT")
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
           count({name}) AS value_count, count(DISTINCT {name}) AS distinct_count,
           avg({numeric_expr}) AS mean_value, stddev_samp({numeric_expr}) AS stddev_value,
           min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
           min({text_expr}) AS min_text, max({text_expr}) AS max_text
    FROM recorded"""


def _airport_trips_sql(name: str, lon_range: str, lat_range: str) -> str:
    return f"""
    SELECT '{name}' AS airport, count(*) AS trip_count, avg(trip_distance) AS avg_distance,
           avg(total_amount) AS avg_fare, avg(duration) AS avg_duration
    FROM clean
    WHERE pickup_longitude BETWEEN {lon_range} AND pickup_latitude BETWEEN {lat_range}
       OR dropoff_longitude BETWEEN {lon_range} AND dropoff_latitude BETWEEN {lat_range}"""


TAXI_COLUMN_PROFILE = WITH_TRIPS + " UNION ALL ".join(
    _column_profile_sql(name, dtype) for name, dtype in _COLUMNS.items()
)

TAXI_HOURLY_DEMAND = f"""{WITH_TRIPS}
SELECT pickup_hour, count(*) AS trip_count, avg(trip_distance) AS avg_distance,
       avg(total_amount) AS avg_fare, avg(tip_amount / fare_amount * 100) AS avg_tip_pct
FROM clean GROUP BY ALL
"""

TAXI_WEEKDAY_DEMAND = f"""{WITH_TRIPS}
SELECT dayofweek(pickup_datetime) + 1 AS pickup_day_of_week, dayname(pickup_datetime) AS day_name,
       count(*) AS trip_count, avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_total
FROM clean GROUP BY ALL
"""

TAXI_DISTANCE_BANDS = f"""{WITH_TRIPS}
SELECT CASE WHEN trip_distance > 10 THEN 'Very Long (>10 mi)'
            WHEN trip_distance > 5 THEN 'Long (5-10 mi)'
            WHEN trip_distance > 1 THEN 'Medium (1-5 mi)'
            ELSE 'Short (≤1 mi)' END AS distance_category,
       count(*) AS trip_count, avg(duration) AS avg_duration_min, avg(total_amount) AS avg_fare
FROM clean GROUP BY ALL
"""

TAXI_PEAK_HOURS = f"""{WITH_TRIPS}
SELECT pickup_hour, count(*) AS trip_count, avg(total_amount) AS avg_fare,
       sum(total_amount) AS total_revenue,
       row_number() OVER (ORDER BY count(*) DESC, pickup_hour) AS peak_rank
FROM recorded WHERE pickup_hour IS NOT NULL GROUP BY pickup_hour
"""

TAXI_PICKUP_HOTSPOTS = f"""{WITH_TRIPS}
SELECT pickup_longitude::VARCHAR::DECIMAL(6,3) AS pickup_lon,
       pickup_latitude::VARCHAR::DECIMAL(6,3) AS pickup_lat, count(*) AS pickup_count,
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_fare
FROM clean
WHERE pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.65 AND 40.85
GROUP BY ALL HAVING pickup_count >= 100
ORDER BY pickup_count DESC, pickup_lon, pickup_lat LIMIT 20
"""

TAXI_AIRPORT_TRIPS = f"""{WITH_TRIPS}
{_airport_trips_sql("JFK Airport", "-73.79 AND -73.76", "40.64 AND 40.66")}
UNION ALL
{_airport_trips_sql("LGA Airport", "-73.89 AND -73.85", "40.76 AND 40.78")}
"""

TAXI_GRID_REVENUE = f"""{WITH_TRIPS}
SELECT floor(pickup_latitude * 100)::BIGINT || '_' || floor(pickup_longitude * 100)::BIGINT
           AS location_grid,
       count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_distance
FROM recorded GROUP BY ALL HAVING trip_count >= 100
"""

TAXI_RUNNING_FARE = f"""{WITH_TRIPS},
numbered AS (
    SELECT pickup_hour,
           row_number() OVER (PARTITION BY pickup_hour ORDER BY pickup_datetime, total_amount)
               AS trip_no,
           pickup_datetime, total_amount
    FROM clean)
SELECT *,
       avg(total_amount) OVER (PARTITION BY pickup_hour ORDER BY trip_no ROWS 100 PRECEDING)
           AS running_avg_fare,
       row_number() OVER (PARTITION BY pickup_hour ORDER BY total_amount DESC, trip_no)
           AS trip_rank_in_hour
FROM numbered
"""

TAXI_TIPS_BY_PAYMENT = f"""{WITH_TRIPS}
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_name,
       count(*) AS sample_size, avg(ratio) AS avg_tip_ratio, avg(total_amount) AS avg_total_fare
FROM (SELECT *, if(fare_amount > 0, tip_amount / fare_amount, 0) AS ratio FROM recorded)
WHERE ratio BETWEEN 0 AND 1 GROUP BY ALL
"""
