-- Each English message line's label against the stored tables.
WITH ranked AS (
    SELECT line_id, subreddit, row_number() OVER (
        PARTITION BY line_id ORDER BY round(sum(weight), 10) DESC, subreddit
    ) AS place
    FROM line_words JOIN stored_index_entries USING (word)
    GROUP BY line_id, subreddit
),
verdicts AS (
    SELECT line_id, arg_min(subreddit, place) FILTER (place <= 3 AND is_large) AS topic
    FROM ranked
    LEFT JOIN (
        SELECT subreddit, word_count > 15000 AS is_large FROM stored_totals
    ) USING (subreddit)
    GROUP BY ALL
)
SELECT line_id, user_name,
    CASE
        WHEN topic IS NOT NULL THEN topic
        WHEN line_id IN (SELECT line_id FROM verdicts) THEN 'No match the threshould constraints'
        WHEN line_id IN (SELECT line_id FROM line_words) THEN 'No matched'
        ELSE 'No matched reddit'
    END AS label,
    topic IS NOT NULL AS matched
FROM parse_message_records LEFT JOIN verdicts USING (line_id)
WHERE lang = 'en'
