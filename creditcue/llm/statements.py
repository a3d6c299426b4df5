"""DuckDB reference queries for the jobs that can be expressed in plain SQL."""

# Check every page against all site rules. If none matches, block URLs with a blocklisted keyword.
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT
        page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        coalesce(regexp_extract(url, '(?s)://[^?#]*(.*)', 1), '') AS rest
    FROM pages
),
ruled AS (
    SELECT
        *,
        CASE
            WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/'
        END AS rule,
        regexp_matches(
            host || path || rest,
            '(^([^/?#]*\.)?|[-/])(ads|adult|bets|casino|pills|porn|spam|viagra|xxx)([^\w%]|$)'
        ) AS unwanted
    FROM parts
)
SELECT
    page_id,
    host,
    path,
    rule,
    CASE
        WHEN rule IN ('net/', 'example.com/de/') OR rule IS NULL AND unwanted THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM ruled
"""
