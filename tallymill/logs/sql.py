"""DuckDB reference SQL that computes the expected log query results for tests."""

from tallymill.functions.sql import NON_SPACE, SPACE, time

_WITH_LINES = f"""
WITH split AS (
    SELECT *, {time("line_text[:19]")} AS stamp,
           nullif(regexp_extract(line_text[20:], '^ ({NON_SPACE}+)', 1), '') AS word
    FROM log_lines),
lines AS (
    SELECT *, if(word IS NULL, NULL, stamp) AS logged_at, if(stamp IS NULL, NULL, word) AS level
    FROM split)
"""

LOG_ANALYSIS_REPORT = f"""{_WITH_LINES}
SELECT *
FROM (SELECT file_name, level, count(*) AS line_count,
             count(*) FILTER (contains(line_text, 'ERROR')) AS error_lines
      FROM lines GROUP BY ALL)
JOIN (SELECT file_name, count(*) AS total_lines, arg_min(logged_at, line_no) AS first_entry,
             arg_max(logged_at, line_no) AS last_entry
      FROM lines GROUP BY ALL) USING (file_name)
"""

LOG_ERROR_ENTRIES = f"""{_WITH_LINES}
SELECT file_name, min(line_no) AS line_no, max(logged_at) AS logged_at, max(level) AS level,
       count(*) AS line_count, string_agg(line_text, chr(10) ORDER BY line_no) AS entry_text
FROM (SELECT *, count(level) OVER (PARTITION BY file_name ORDER BY line_no) AS entry FROM lines)
GROUP BY file_name, entry HAVING contains(entry_text, 'ERROR')
"""

LOG_MESSAGE_PATTERNS = f"""{_WITH_LINES}
SELECT level, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS entries,
       count(DISTINCT file_name) AS files, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (SELECT *, regexp_replace(line_text[21 + length(level):], '^{SPACE}+', '') AS message
      FROM lines WHERE level IS NOT NULL)
GROUP BY ALL
"""
