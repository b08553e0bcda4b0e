-- Matched records by author and topic.
SELECT user_id, subreddit, count(*) AS records
FROM matched_records
WHERE user_id IS NOT NULL
GROUP BY ALL
