-- Each topic's authors and their latest follower counts.
WITH latest AS (
    SELECT user_id, user_info.followers_count AS followers
    FROM messages
    WHERE followers IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, record_id DESC
    ) = 1
)
SELECT subreddit, count(*) AS author_count,
    sum(coalesce(followers, 0))::BIGINT AS follower_sum,
    max(coalesce(followers, 0)) AS max_followers
FROM author_interests LEFT JOIN latest USING (user_id)
GROUP BY ALL
