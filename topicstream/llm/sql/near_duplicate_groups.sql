-- Each document's smallest id among those that chains of nine tenths shared word triples reach.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT doc_id, unnest(list_distinct([
            array_to_string(words[start:start + 2], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 2, 1))
        ])) AS shingle
        FROM texts
        WHERE words <> []
    )
),
links AS (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM shingles AS own JOIN shingles AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id, size
