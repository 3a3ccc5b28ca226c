"""DuckDB SQL reference implementations of some corpus queries, for testing on arbitrary data."""

# These queries lower-case only ASCII A-Z.
_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH items AS (
    SELECT item_id::VARCHAR AS item,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT DISTINCT item, width, array_to_string(words[first:first + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS width,
                 unnest(range(1, greatest(len(words) - 8, 2))) AS first
          FROM items WHERE len(words) > 0)
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases AS (
    SELECT doc, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc, item, unnest(range(first, first + width)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(list_count(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.doc = hits.doc
"""

BOILERPLATE_LINES_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines,
           string_split({_LOWER_TEXT_SQL}, chr(10)) AS lowered
    FROM documents
), lines AS (
    SELECT doc, doc_id, unnest(range(len(lines))) AS place, unnest(lines) AS line,
           regexp_replace(unnest(lowered), '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
    FROM docs
), common AS (
    SELECT key, true AS dropped FROM lines WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT doc) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
           AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc, doc_id
"""
