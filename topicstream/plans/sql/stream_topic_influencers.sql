-- Each topic's five authors with the most impressions.
WITH authors AS (
    SELECT subreddit, user_id, count(*) AS message_count,
        coalesce(sum(user_info.followers_count), 0)::BIGINT AS impressions
    FROM matched_records
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY impressions DESC, user_id
    )::INT AS place,
    user_id, message_count, impressions
FROM authors
QUALIFY place <= 5
