-- Labels against the stored index before 11 March 2024, and against the upserted one from then on.
WITH weights AS (
    SELECT word, subreddit, frequency * ln(
        (SELECT nullif(count(*), 0) FROM stored_totals) / count(*) OVER (PARTITION BY word)
    ) AS weight
    FROM batch_index_upsert
),
ranked AS (
    SELECT record_id, subreddit, row_number() OVER (
        PARTITION BY record_id ORDER BY round(sum(weight), 10) DESC, subreddit
    ) AS place
    FROM record_words JOIN weights USING (word)
    GROUP BY record_id, subreddit
),
verdicts AS (
    SELECT record_id, arg_min(subreddit, place) FILTER (place <= 3 AND is_large) AS topic
    FROM ranked
    LEFT JOIN (
        SELECT subreddit, word_count > 15000 AS is_large FROM stored_totals
    ) USING (subreddit)
    GROUP BY ALL
)
SELECT record_id, 1 AS index_version, label, matched
FROM classify_messages JOIN messages USING (record_id)
WHERE received_at < TIMESTAMPTZ '2024-03-11 00:00:00+00'
UNION ALL
SELECT record_id, 2,
    CASE
        WHEN topic IS NOT NULL THEN topic
        WHEN record_id IN (SELECT record_id FROM verdicts)
            THEN 'No match the threshould constraints'
        WHEN record_id IN (SELECT record_id FROM record_words) THEN 'No matched'
        ELSE 'No matched reddit'
    END,
    topic IS NOT NULL
FROM english_records LEFT JOIN verdicts USING (record_id)
WHERE received_at >= TIMESTAMPTZ '2024-03-11 00:00:00+00'
