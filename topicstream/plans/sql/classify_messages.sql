-- Each record's best topic that is large enough, or why there is none.
WITH verdicts AS (
    SELECT record_id,
        arg_min(subreddit, place) FILTER (qualifies) AS topic,
        arg_min(score, place) FILTER (qualifies) AS score
    FROM top_k_topics
    GROUP BY ALL
)
SELECT record_id, user_name,
    CASE
        WHEN topic IS NOT NULL THEN topic
        WHEN record_id IN (SELECT record_id FROM verdicts)
            THEN 'No match the threshould constraints'
        WHEN record_id IN (SELECT record_id FROM record_words) THEN 'No matched'
        ELSE 'No matched reddit'
    END AS label,
    topic IS NOT NULL AS matched,
    score
FROM english_records LEFT JOIN verdicts USING (record_id)
