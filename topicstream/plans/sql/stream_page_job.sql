-- The leaderboard without its leader, each topic with the author of the most impressions.
WITH leading_authors AS (
    SELECT label AS subreddit, user_id, sum(coalesce(followers, 0))::BIGINT AS impressions
    FROM stream_classify_job JOIN line_numbers USING (line_id)
    WHERE matched AND user_id IS NOT NULL
    GROUP BY label, user_id
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY impressions DESC, user_id) = 1
)
SELECT place, subreddit, message_count, user_id, impressions
FROM stream_leaderboard_job LEFT JOIN leading_authors USING (subreddit)
WHERE place > 1
