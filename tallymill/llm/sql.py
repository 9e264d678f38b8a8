"""Plain DuckDB SQL equivalents of corpus queries, covering the full output or its fixed columns."""

URL_VERDICTS = r"""
WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, winner.rule AS rule, coalesce(winner.verdict, 'allow') AS verdict
FROM (
    SELECT *, (
        SELECT arg_max({rule: r.host || r.path, verdict: r.verdict}, length(r.host || r.path))
        FROM rules r
        WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    ) AS winner
    FROM urls u
)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER copies > 1 AS is_revisit,
           first_value(page_id) OVER copies AS original
    FROM payloads
    WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST, url NULLS FIRST)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM ranked
"""

RULE_MEASURES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(len(words) - 2)) AS place,
           unnest(words[:-3]) AS first, unnest(words[2:-2]) AS second, unnest(words[3:]) AS third
    FROM texts
    WHERE len(words) >= 3
), repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, first, second, third) > 1),
         range(3) steps (step)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(repeated.n_repeat_words, 0) > 50 * len(words)
           AS base_failed
FROM texts LEFT JOIN repeated USING (row_no)
"""
