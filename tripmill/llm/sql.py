"""What some queries of this package return, stated plainly for DuckDB. The tests compare the two."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

LINE_DEDUP = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
windows AS (
    SELECT doc_id, place AS first, max(place) OVER three AS last, list(content) OVER three AS contents
    FROM trimmed WHERE content <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
later AS (
    SELECT * FROM windows WHERE len(contents) = 3
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS place, true AS gone FROM later)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed_lines,
       CASE WHEN count(gone) = 0 THEN any_value(text)
            ELSE coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS first,
           unnest([array_to_string(words[i + 1 : i + 50], ' ') FOR i IN range(len(words) - 49)]) AS passage
    FROM split
),
later AS (SELECT doc_id, first FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(first, first + 50)) AS place, true AS gone FROM later)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE lowered AS (SELECT doc_id, translate(text, {_LOWERCASE_TRANSLATE_ARGS}) AS text FROM documents),
split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = via
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(via) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""
