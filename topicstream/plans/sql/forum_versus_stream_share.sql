-- Each topic's share of posts and of matched records.
WITH counts AS (
    SELECT subreddit, count(*) FILTER (is_post) AS post_count,
        count(*) FILTER (NOT is_post) AS message_count
    FROM (
        SELECT subreddit, true AS is_post FROM posts WHERE subreddit IS NOT NULL
        UNION ALL
        SELECT subreddit, false FROM matched_records
    )
    GROUP BY ALL
)
SELECT *,
    post_count / greatest(sum(post_count) OVER (), 1) AS post_share,
    message_count / greatest(sum(message_count) OVER (), 1) AS message_share,
    message_share / nullif(post_share, 0) AS share_ratio
FROM counts
