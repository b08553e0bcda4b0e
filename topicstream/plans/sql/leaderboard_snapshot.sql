-- The first ten places as one snapshot row.
SELECT 'tweet_count_web' AS category,
    concat('{', string_agg(to_json(subreddit) || ':' || message_count, ',' ORDER BY place), '}')
        AS content
FROM topic_counts
WHERE place <= 10
