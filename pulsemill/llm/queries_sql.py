"""Brute-force DuckDB SQL reference implementations of corpus queries, for small tables."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), sets AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, number) AS place,
        list_distinct(regexp_extract_all(
            translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+')) AS words
    FROM lines
), members AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM sets
), repeats AS (
    SELECT DISTINCT later.place
    FROM members AS later JOIN members AS earlier USING (word)
    WHERE earlier.place < later.place
        AND 5 * least(earlier.size, later.size) >= 4 * greatest(earlier.size, later.size)
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), judged AS (
    SELECT doc_id, number, line, place IN (FROM repeats) AS removed FROM sets
)
SELECT doc_id, count(*) FILTER (removed) AS n_removed,
    coalesce(list(number ORDER BY number) FILTER (removed), []) AS removed_lines,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '')
    END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

RANKED_SEARCH_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), weighed AS (
    SELECT doc_id, term, tf,
        floor(1000 * ln(
            (2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // n_terms AS norm
    FROM postings, (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings)
), scores AS (
    SELECT item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM weighed JOIN (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
