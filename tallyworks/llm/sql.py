"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS content
    FROM lines
    WHERE content <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER own AS last_line,
           [content, lead(content) OVER own, lead(content, 2) OVER own] AS contents
    FROM filled
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS removed FROM later
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text,
           count(removed) AS removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
