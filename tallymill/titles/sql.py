"""DuckDB reference SQL that produces the expected results for the catalogue query tests."""

from tallymill.functions.sql import NON_SPACE, strip_whitespace, cast_if_matches
from tallymill.sources.schemas import TABLE_SCHEMAS

_COLUMNS = list(TABLE_SCHEMAS["media_titles"])
_DURATION_MINUTES = cast_if_matches(
    strip_whitespace("replace(duration, 'min', '')"), "[0-9]{1,9}", "INTEGER"
)


def _title_case_sql(expr: str) -> str:
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({strip_whitespace(expr)}, '[{cased_letters}]+|[^{cased_letters}]+')"
    capitalized = f"if(regexp_matches(run, '[{cased_letters}]'), upper(run[1]) || lower(run[2:]), run)"
    words = f"list_transform({tokens}, lambda run: {capitalized})"
    return f"if({expr} IS NULL, NULL, coalesce(array_to_string({words}, ''), ''))"


WITH_TITLES = f"""
WITH titles AS (
    SELECT *, {_title_case_sql("title")} AS title_cleaned,
           if(release_year BETWEEN 1900 AND 2025, release_year, NULL) AS valid_year,
           if(content_type = 'Movie' AND contains(duration, 'min'), nullif({_DURATION_MINUTES}, 0), NULL)
               AS duration_minutes,
           count(*) OVER (PARTITION BY show_id) AS id_copies,
           count(*) OVER (PARTITION BY title, release_year, content_type) AS content_copies
    FROM media_titles)
"""

_PROFILE_COUNTS = [
    *[("missing", name, f"count(*) - count({name})") for name in _COLUMNS],
    ("invalid", "release_year", "count(release_year) - count(valid_year)"),
    (
        "invalid",
        "content_type",
        "count(*) - count(*) FILTER (content_type IN ('Movie', 'TV Show'))",
    ),
    (
        "invalid",
        "duration",
        """count(*) FILTER (content_type = 'Movie' AND duration NOT LIKE '%min%'
                         OR content_type = 'TV Show' AND duration NOT LIKE '%Season%')""",
    ),
    ("duplicate", "show_id", "count(*) - count(DISTINCT [show_id])"),
    ("duplicate", "content", "count(*) FILTER (content_copies > 1)"),
    ("distinct", "show_id", "count(DISTINCT show_id)"),
    ("distinct", "title", "count(DISTINCT title)"),
    ("country_format", "Multiple", "count(*) FILTER (country LIKE '%,%')"),
    ("country_format", "Single", "count(*) FILTER (country NOT LIKE '%,%')"),
    ("rows", "all", "count(*)"),
]

TITLES_QUALITY_PROFILE = f"""{WITH_TITLES}
SELECT 'date_tokens' AS metric,
       len(regexp_extract_all(date_added, '{NON_SPACE}+'))::VARCHAR AS subject, count(*) AS n
FROM titles WHERE date_added IS NOT NULL GROUP BY subject
""" + "\n".join(
    f"UNION ALL SELECT '{metric}', '{subject}', {count_expr} FROM titles"
    for metric, subject, count_expr in _PROFILE_COUNTS
)

_AGE_RATINGS = """('G', 'PG', 'PG-13', 'R', 'NC-17', 'TV-Y', 'TV-Y7', 'TV-G', 'TV-PG', 'TV-14',
                   'TV-MA', 'NR', 'UR', 'NOT RATED')"""

# (rule number, count() argument for the checked rows, failure condition, minimum pass percentage)
_VALUE_RULES = [
    (3, "show_id", "show_id IS NOT NULL AND id_copies > 1", 100),
    (4, "*", "show_id IS NULL", 100),
    (5, "*", "title IS NULL", 100),
    (6, "*", "content_type IS NULL", 100),
    (7, "*", "director IS NULL", 70),
    (8, "*", "cast_members IS NULL", 80),
    (9, "*", "release_year IS NULL", 99),
    (10, "content_type", "content_type NOT IN ('Movie', 'TV Show')", 100),
    (11, "release_year", "release_year NOT BETWEEN 1900 AND 2025", 100),
    (12, "rating", f"rating NOT IN {_AGE_RATINGS}", 95),
    (13, "show_id", "NOT regexp_full_match(show_id, 's[0-9]+')", 100),
    (14, "title", f"{strip_whitespace('title')} = ''", 100),
    (15, "*", "duration IS NULL", 95),
    (17, "title", "length(title) NOT BETWEEN 1 AND 200", 100),
]

TITLES_EXPECTATION_SUITE = f"""{WITH_TITLES}
SELECT 1 AS rule_no, NULL::BIGINT AS checked, NULL::BIGINT AS unexpected,
       count(*) BETWEEN 1000 AND 50000 AS success
FROM titles
UNION ALL SELECT 2, NULL, NULL, list(column_name) = {_COLUMNS} FROM (DESCRIBE media_titles)
UNION ALL SELECT 16, NULL, NULL, coalesce(avg(release_year) BETWEEN 1990 AND 2025, false)
FROM titles
""" + "\n".join(
    f"""UNION ALL SELECT {rule_no}, count({count_arg}) AS seen, count(*) FILTER ({fail_condition}) AS failed,
        (seen - failed) * 100 >= seen * {min_pass_percent} FROM titles"""
    for rule_no, count_arg, fail_condition, min_pass_percent in _VALUE_RULES
)


def _pass_rate_sql(condition: str, default: int = 100) -> str:
    return f"coalesce(avg(({condition})::INT) * 100, {default})"


TITLES_QUALITY_MONITOR = f"""{WITH_TITLES},
scores AS (
    SELECT coalesce((3 * (count(show_id) + count(title) + count(content_type))
                     + 2 * (count(director) + count(cast_members) + count(release_year)
                            + count(rating))
                     + count(country) + count(date_added) + count(duration) + count(listed_in)
                     + count(description)) * 100 / nullif(22 * count(*), 0), 100) AS completeness,
           coalesce((count(*) FILTER (content_type IN ('Movie', 'TV Show')) + count(valid_year)
                     + count(*) FILTER (regexp_full_match(show_id, 's[0-9]+'))
                     + count(*) FILTER (title_cleaned <> '')) * 25 / nullif(count(*), 0), 100)
               AS validity,
           coalesce((50 * count(DISTINCT show_id) + 20 * count(DISTINCT title)
                     + 30 * count(DISTINCT struct_pack(title, release_year, content_type)))
                    / nullif(count(*), 0), 100) AS uniqueness,
           ({_pass_rate_sql("regexp_full_match(date_added, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')", 0)}
            + {_pass_rate_sql("country = " + _title_case_sql("country"))}
            + {_pass_rate_sql("if(content_type = 'Movie', regexp_matches(duration, '[0-9]+ min'), NULL)")}
              / 2
            + {_pass_rate_sql("if(content_type = 'TV Show', duration ~ '(?s).*[0-9]+ Season.*', NULL)")}
              / 2) / 3 AS consistency
    FROM titles),
dimensions AS (
    SELECT unnest(['completeness', 'validity', 'uniqueness', 'consistency', 'overall'])
               AS dimension,
           unnest([completeness, validity, uniqueness, consistency,
                   (30 * completeness + 30 * validity + 25 * uniqueness + 15 * consistency) / 100])
               AS score,
           unnest([80, 95, 99, 90, NULL]) AS threshold
    FROM scores)
SELECT *, CASE WHEN score >= threshold THEN 'PASS' WHEN score < threshold THEN 'FAIL'
               WHEN score >= 90 THEN 'EXCELLENT' WHEN score >= 80 THEN 'GOOD'
               WHEN score >= 70 THEN 'ACCEPTABLE' ELSE 'NEEDS_IMPROVEMENT' END AS status,
       if(status = 'FAIL', if(score < 50, 'HIGH', 'MEDIUM'), NULL) AS alert_level
FROM dimensions
"""

TITLES_BUSINESS_RULES = f"""{WITH_TITLES},
rules AS (
    SELECT 'movies_duration' AS rule, count(duration_minutes) AS passing,
           count(*) FILTER (content_type = 'Movie') AS checked, 80 AS threshold
    FROM titles
    UNION ALL SELECT 'release_year', count(valid_year), count(*), 95 FROM titles
    UNION ALL SELECT 'title_completeness', count(title), count(*), 100 FROM titles
    UNION ALL SELECT 'unique_id', count(DISTINCT show_id), count(*), 100 FROM titles)
SELECT rule, passing, checked, if(checked = 0, 0, passing * 100 / checked) AS pass_rate,
       threshold, pass_rate >= threshold AS passed
FROM rules
"""

TITLES_DUPLICATE_CONTENT = f"""{WITH_TITLES}
SELECT show_id, title, release_year, content_type, id_copies, content_copies
FROM titles WHERE id_copies > 1 OR content_copies > 1
"""

TITLES_YEAR_HISTOGRAM = """
WITH span AS (
    SELECT if(min(release_year) = max(release_year), 0.5, 0) AS margin,
           min(release_year) - margin AS low, max(release_year) + margin AS high,
           count(release_year) AS total
    FROM media_titles HAVING total > 0),
bins AS (
    SELECT *, low * 30 + (high - low) * (bin_no - 1) AS lower_30,
           low * 30 + (high - low) * bin_no AS upper_30
    FROM (SELECT *, unnest(range(1, 31)) AS bin_no FROM span))
SELECT bin_no, lower_30::DOUBLE / 30 AS lower_edge, upper_30::DOUBLE / 30 AS upper_edge,
       count(release_year) AS titles, count(release_year) * 100 / max(total) AS share_percent
FROM bins LEFT JOIN media_titles
  ON release_year::BIGINT * 30 >= lower_30 AND (release_year::BIGINT * 30 < upper_30 OR bin_no = 30)
GROUP BY ALL
"""
