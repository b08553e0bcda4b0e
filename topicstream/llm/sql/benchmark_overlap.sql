-- The words of each document that lie in ten consecutive words of an item, or in a shorter item.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
windows AS (
    SELECT is_item, id, width, start, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM texts,
        (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND words <> []),
        unnest(generate_series(1, len(words) - width + 1)) AS starts (start)
    WHERE NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT own.id, count(DISTINCT place) AS n_hit, count(DISTINCT item.id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item.id::VARCHAR))), ',') AS item_ids
    FROM windows AS own JOIN windows AS item USING (passage),
        unnest(range(own.start, own.start + own.width)) AS places (place)
    WHERE item.is_item AND NOT own.is_item
    GROUP BY own.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
