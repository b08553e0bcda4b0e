-- Per topic, the judged messages that have it as verdict, as label, and as both.
WITH outcomes AS (
    SELECT record_id, verdict, CASE WHEN matched THEN label END AS predicted,
        unnest(list_distinct([verdict, predicted])) AS subreddit
    FROM judged_records JOIN classify_messages USING (record_id)
)
SELECT subreddit,
    count(*) FILTER (subreddit = verdict) AS actual_count,
    count(*) FILTER (subreddit = predicted) AS predicted_count,
    count(*) FILTER (verdict = predicted) AS correct_count,
    count(place) FILTER (subreddit = verdict) AS top_three_count,
    count(*) FILTER (predicted IS NULL) AS unmatched_count,
    count(*) FILTER (verdict IS NULL) AS off_topic_count,
    correct_count / nullif(predicted_count, 0) AS precision_rate,
    correct_count / nullif(actual_count, 0) AS recall_rate
FROM outcomes LEFT JOIN top_k_topics USING (record_id, subreddit)
WHERE subreddit IS NOT NULL
GROUP BY subreddit
