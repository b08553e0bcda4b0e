-- The weighted topics of every stored entry that is a JSON object of numbers.
WITH listed AS (
    SELECT word, entry.key AS subreddit, TRY_CAST(entry.value AS DOUBLE) AS frequency
    FROM stored_index, json_each(
        CASE WHEN regexp_matches(counts, '^\s*\{') AND json_valid(counts) THEN counts END
    ) AS entry
    QUALIFY bool_and(entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) OVER (PARTITION BY word)
        AND entry.id = max(entry.id) OVER (PARTITION BY word, entry.key)
)
SELECT word, subreddit, frequency,
    count(*) OVER (PARTITION BY word)::INT AS topic_count,
    frequency * ln((SELECT nullif(count(*), 0) FROM stored_totals) / topic_count) AS weight
FROM listed
