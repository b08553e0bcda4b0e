-- The ranked entries of every snapshot that is a JSON object of integers.
WITH listed AS (
    SELECT category, entry.key AS subreddit, TRY_CAST(entry.value AS BIGINT) AS message_count
    FROM stored_snapshots, json_each(
        CASE WHEN regexp_matches(content, '^\s*\{') AND json_valid(content) THEN content END
    ) AS entry
    QUALIFY bool_and(entry.type IN ('BIGINT', 'UBIGINT')) OVER (PARTITION BY category)
        AND entry.id = max(entry.id) OVER (PARTITION BY category, entry.key)
)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY message_count DESC, subreddit)::INT AS place,
    subreddit, message_count
FROM listed
