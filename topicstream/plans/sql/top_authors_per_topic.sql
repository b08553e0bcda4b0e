-- Each topic's three display names with the most records.
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY count(*) DESC, user_name
    )::INT AS place,
    user_name, count(*) AS message_count
FROM matched_records
WHERE user_name IS NOT NULL
GROUP BY subreddit, user_name
QUALIFY place <= 3
