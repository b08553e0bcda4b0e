-- Precision and recall per topic on the later posts.
WITH truths AS (
    SELECT subreddit, sum(post_count) AS posts_in_topic,
        sum(post_count) FILTER (subreddit = predicted) AS posts_found
    FROM topic_confusion GROUP BY ALL
),
guesses AS (
    SELECT predicted AS subreddit, sum(post_count) AS posts_guessed
    FROM topic_confusion WHERE predicted IS NOT NULL GROUP BY ALL
)
SELECT subreddit,
    coalesce(posts_in_topic, 0)::BIGINT AS actual_count,
    coalesce(posts_guessed, 0)::BIGINT AS predicted_count,
    coalesce(posts_found, 0)::BIGINT AS correct_count,
    correct_count / posts_guessed AS precision_rate,
    correct_count / posts_in_topic AS recall_rate
FROM truths FULL JOIN guesses USING (subreddit)
