"""DuckDB reference SQL for testing query results, or their model-independent columns."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 13) AS size
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0)
), passages AS (
    SELECT doc_id, unnest(starts) AS start,
        unnest(list_transform(starts, lambda i: array_to_string(words[i:i + size - 1], ' ')))
            AS passage
    FROM (
        SELECT *, range(1, len(words) - size + 2) AS starts
        FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    )
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + size)) AS place
    FROM passages JOIN windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

SITE_LINE_DEDUP = r"""
WITH pages AS (
    SELECT *, string_split(coalesce(text, ''), chr(10)) AS lines,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, site_pages, text IS NOT NULL AS has_text,
            unnest(lines) AS line, unnest(range(len(lines))) AS place
        FROM pages
    )
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS n_pages,
        bare <> '' AND n_pages >= 3 AND 100 * n_pages > site_pages AS removed
    FROM lines
)
SELECT doc_id, source,
    CASE WHEN has_text THEN
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '')
    END AS text,
    count(*) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM judged GROUP BY doc_id, source, has_text
"""

BASE_QUALITY_COUNTS = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(starts) AS start,
        unnest(list_transform(starts, lambda i: array_to_string(words[i:i + 4], ' '))) AS passage
    FROM (SELECT *, range(1, len(words) - 3) AS starts FROM docs)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS place
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""
