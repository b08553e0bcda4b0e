-- Each record's label when only a word's twenty most frequent topics score.
WITH kept AS (
    SELECT * FROM stored_index_entries
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY frequency DESC, subreddit) <= 20
),
ranked AS (
    SELECT record_id, subreddit, row_number() OVER (
        PARTITION BY record_id ORDER BY round(sum(weight), 10) DESC, subreddit
    ) AS place
    FROM record_words JOIN kept USING (word)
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
SELECT record_id,
    CASE
        WHEN topic IS NOT NULL THEN topic
        WHEN record_id IN (SELECT record_id FROM verdicts)
            THEN 'No match the threshould constraints'
        WHEN record_id IN (SELECT record_id FROM record_words) THEN 'No matched'
        ELSE 'No matched reddit'
    END AS pruned_label
FROM english_records LEFT JOIN verdicts USING (record_id)
