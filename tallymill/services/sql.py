"""DuckDB reference SQL that gives the expected results of the service queries in tests."""

from tallymill.functions.sql import day


def _json_integer_sql(expr: str) -> str:
    return f"if(json_type({expr}) IN ('BIGINT', 'UBIGINT'), try_cast(({expr}) AS BIGINT), NULL)"


_WITH_CALLS = """
WITH parsed AS (
    SELECT *, if(success AND json_valid(body), body, NULL)::JSON AS doc,
           if(json_type(doc) = 'ARRAY', doc -> 0, doc) AS head
    FROM api_calls),
usable AS (
    SELECT *, head AS rec FROM parsed
    WHERE subject IS NOT NULL AND json_type(head) = 'OBJECT' AND len(json_keys(head)) > 0)
"""
_NEWEST_FIRST = "ORDER BY called_at DESC, call_id DESC"
_AS_OF = "(SELECT max(called_at) FROM api_calls)"
_STATUS = """CASE WHEN success_rate < 0.9 THEN 'unhealthy'
            WHEN avg_response_time > 5 OR success_rate < 0.95 THEN 'degraded' ELSE 'healthy' END"""

API_CASE_HISTORY = f"""{_WITH_CALLS},
reports AS (
    SELECT *, unnest(json_keys(rec, '$.timeline.cases')) AS written
    FROM usable WHERE endpoint = 'history')
SELECT subject AS country, {day("written")} AS report_date,
       {_json_integer_sql("rec -> 'timeline' -> 'cases' -> written")} AS confirmed,
       {_json_integer_sql("rec -> 'timeline' -> 'deaths' -> written")} AS deaths,
       {_json_integer_sql("rec -> 'timeline' -> 'recovered' -> written")} AS recovered,
       if(confirmed < deaths + recovered, 0, confirmed - deaths - recovered) AS active
FROM reports WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject, written {_NEWEST_FIRST}) = 1
"""

API_GDP_SERIES = f"""{_WITH_CALLS},
reports AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(doc, '$[1][*]') AS items
          FROM parsed WHERE endpoint = 'gdp' AND subject IS NOT NULL))
SELECT subject AS country, (item ->> 'date')::INTEGER AS gdp_year,
       if(json_type(item -> 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(item ->> 'value' AS DOUBLE), NULL) AS gdp,
       called_at AS fetched_at
FROM reports
WHERE json_type(item -> 'date') = 'VARCHAR' AND regexp_full_match(item ->> 'date', '[0-9]{{4}}')
QUALIFY row_number() OVER (PARTITION BY subject, gdp_year {_NEWEST_FIRST}, place DESC) = 1
"""

COUNTRY_CASE_RATES = f"""{_WITH_CALLS},
readings AS (
    SELECT *, {_json_integer_sql("rec -> 'cases'")} AS c, {_json_integer_sql("rec -> 'deaths'")} AS d,
           {_json_integer_sql("rec -> 'recovered'")} AS r
    FROM usable WHERE endpoint = 'current' AND subject <> 'all' AND c IS NOT NULL)
SELECT subject AS country, first(c {_NEWEST_FIRST}) AS cases,
       first(d {_NEWEST_FIRST}) FILTER (d IS NOT NULL) AS deaths,
       first(r {_NEWEST_FIRST}) FILTER (r IS NOT NULL) AS recovered,
       deaths / nullif(cases, 0) * 100 AS death_rate,
       recovered / nullif(cases, 0) * 100 AS recovery_rate, max(c) AS peak_cases,
       row_number() OVER (ORDER BY max(c) DESC, subject) <= 5 AS is_top_five
FROM readings GROUP BY subject
"""

COUNTRY_SNAPSHOT_REFRESH = f"""{_WITH_CALLS},
countries AS (
    SELECT DISTINCT subject AS country FROM api_calls
    WHERE endpoint = 'current' AND subject <> 'all'),
wishes AS (
    SELECT country, 1 AS source_no, 'current' AS endpoint, [country, 'all'] AS subjects
    FROM countries
    UNION ALL
    SELECT country, 2, 'profile',
           CASE country WHEN 'UVR' THEN ['UVR', 'United Veloria', 'Veloria']
                WHEN 'NKT' THEN ['NKT', 'North Ketland'] ELSE [country] END
    FROM countries
    UNION ALL SELECT country, 3, 'gdp', [country, 'WLD'] FROM countries),
chosen AS (
    SELECT *
    FROM (SELECT *, unnest(subjects) AS subject, generate_subscripts(subjects, 1) AS choice
          FROM wishes)
    JOIN usable USING (endpoint, subject)
    QUALIFY row_number() OVER (
        PARTITION BY country, endpoint ORDER BY choice, called_at DESC, call_id DESC) = 1)
SELECT country,
       coalesce(max({_json_integer_sql("rec -> 'cases'")}) FILTER (source_no = 1), 0) AS cases,
       coalesce(max({_json_integer_sql("rec -> 'deaths'")}) FILTER (source_no = 1), 0) AS deaths,
       coalesce(max({_json_integer_sql("rec -> 'recovered'")}) FILTER (source_no = 1), 0) AS recovered,
       coalesce(max({_json_integer_sql("rec -> 'population'")}) FILTER (source_no = 2), 0) AS population,
       coalesce(list(endpoint ORDER BY source_no) FILTER (choice > 0), []) AS data_sources,
       coalesce(list(endpoint ORDER BY source_no) FILTER (choice > 1), []) AS fallbacks_used,
       count(endpoint) / 3 AS data_quality_score, max(called_at) AS last_updated
FROM countries LEFT JOIN chosen USING (country) GROUP BY country
"""

COUNTRY_INTEGRATION_REPORT = f"""
SELECT count(*) AS countries, count(*) FILTER (len(data_sources) = 3) AS complete_countries,
       coalesce(sum(len(data_sources)), 0)::BIGINT AS sources_answered,
       coalesce(sum(len(fallbacks_used)), 0)::BIGINT AS fallbacks_used,
       avg(data_quality_score) * 100 AS integration_percent
FROM ({COUNTRY_SNAPSHOT_REFRESH})
"""

API_HEALTH_CHECK = f"""
WITH figures AS (
    SELECT api_name, count(call_id) AS calls, count(*) FILTER (NOT success) AS error_count,
           coalesce(count(*) FILTER (success) / nullif(calls, 0), 0) AS success_rate,
           coalesce(avg(response_time) FILTER (isfinite(response_time)), 0) AS avg_response_time,
           max(called_at) FILTER (success) AS last_success
    FROM (SELECT DISTINCT api_name FROM api_calls)
    LEFT JOIN (FROM api_calls WHERE called_at > {_AS_OF} - INTERVAL 1 HOUR) USING (api_name)
    GROUP BY api_name)
SELECT *, if(calls = 0, 'unknown', {_STATUS}) AS status,
       CASE WHEN success_rate >= 0.98 AND avg_response_time < 2 THEN 'A'
            WHEN success_rate >= 0.95 AND avg_response_time < 3 THEN 'B'
            WHEN success_rate >= 0.9 THEN 'C' ELSE 'D' END AS grade,
       CASE WHEN success_rate < 0.9 THEN 'D' WHEN success_rate < 0.95 THEN 'C'
            WHEN avg_response_time > 3 THEN 'B' ELSE 'A' END AS report_grade,
       if(bool_and(status = 'healthy') OVER (), 'HEALTHY', 'DEGRADED') AS overall_health
FROM figures
"""

API_HISTORY_RETENTION = f"""
WITH checks AS (
    SELECT *, {_STATUS} AS status
    FROM (SELECT api_name, date_trunc('hour', called_at) + INTERVAL 1 HOUR AS checked_at,
                 count(*) FILTER (success) / count(*) AS success_rate,
                 avg(response_time) FILTER (isfinite(response_time)) AS avg_response_time
          FROM api_calls GROUP BY ALL))
SELECT 'performance' AS record_kind, *, NULL::BOOLEAN AS resolved
FROM checks WHERE checked_at >= {_AS_OF} - INTERVAL 30 DAY
UNION ALL
SELECT 'alert', *, checked_at < {_AS_OF} - INTERVAL 30 DAY FROM checks WHERE status <> 'healthy'
"""

API_DASHBOARD_EXPORT = f"""
WITH history AS ({API_HISTORY_RETENTION}),
latest AS (
    FROM history WHERE record_kind = 'performance' QUALIFY checked_at = max(checked_at) OVER ()),
alerts AS (
    FROM history WHERE NOT resolved AND checked_at > {_AS_OF} - INTERVAL 24 HOUR
    ORDER BY checked_at DESC, api_name LIMIT 10)
SELECT {_AS_OF} AS as_of, count(*) AS countries_monitored,
       count(*) FILTER (last_updated > {_AS_OF} - INTERVAL 1 HOUR) AS countries_updated_recently,
       coalesce(avg(data_quality_score), 0) AS average_data_quality,
       (SELECT count(*) FROM latest) AS total_apis,
       (SELECT count(*) FROM latest WHERE status = 'healthy') AS healthy_apis,
       (SELECT count(*) FROM alerts) AS active_alerts,
       (SELECT coalesce(list(api_name ORDER BY checked_at DESC, api_name), []) FROM alerts)
           AS alert_apis
FROM ({COUNTRY_SNAPSHOT_REFRESH})
"""

API_RESPONSE_QUALITY = f"""{_WITH_CALLS},
scored AS (
    SELECT call_id, api_name, called_at, json_keys(doc) AS names,
           CASE api_name
                WHEN 'case_stats' THEN ['cases', 'deaths', 'recovered', 'active', 'country']
                WHEN 'country_facts' THEN ['name', 'population', 'region', 'capital']
                WHEN 'economy' THEN ['value', 'date', 'country'] END AS expected,
           len(list_filter(json_type(doc, '$.*'), lambda kind: kind = 'NULL')) AS null_values,
           coalesce(1 - len(list_intersect(expected, names)) / len(expected), 0) AS absent_share,
           CASE WHEN len(names) > 0 THEN 1 - 0.3 * absent_share - 0.2 * (null_values / len(names))
                WHEN json_array_length(doc) > 0 THEN 1 ELSE 0 END::DOUBLE AS score
    FROM parsed)
SELECT this.call_id, this.api_name, this.score AS quality_score,
       avg(other.score) AS recent_quality,
       count(*) >= 5 AND avg(other.score) < 0.8 - 1e-12 AS low_quality_alert
FROM scored AS this JOIN scored AS other
  ON other.api_name = this.api_name AND other.called_at > this.called_at - INTERVAL 10 MINUTE
 AND (other.called_at, other.call_id) <= (this.called_at, this.call_id)
GROUP BY ALL
"""

API_OUTAGES = """
WITH numbered AS (
    SELECT *, lead(called_at) OVER by_time AS next_at,
           row_number() OVER by_time - row_number() OVER by_outcome AS run
    FROM api_calls
    WINDOW by_time AS (PARTITION BY api_name ORDER BY called_at, call_id),
           by_outcome AS (PARTITION BY api_name, success ORDER BY called_at, call_id))
SELECT api_name, first(call_id ORDER BY called_at, call_id) AS first_call_id,
       min(called_at) AS started_at, max(called_at) AS last_failure_at,
       last(next_at ORDER BY called_at, call_id) AS recovered_at, count(*) AS failed_calls
FROM numbered WHERE NOT success GROUP BY api_name, run HAVING count(*) >= 5
"""
