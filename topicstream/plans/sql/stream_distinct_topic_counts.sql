-- Different messages and repeated records per stored topic.
SELECT subreddit, count(DISTINCT message_id) AS message_count,
    count(message_id) - message_count AS repeat_count
FROM stored_totals LEFT JOIN matched_records USING (subreddit)
GROUP BY subreddit
