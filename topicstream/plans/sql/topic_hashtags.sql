-- Each topic's ten most used hashtags.
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY count(*) DESC, hashtag
    )::INT AS place,
    hashtag, count(*) AS record_count,
    count(*) / sum(count(*)) OVER (PARTITION BY hashtag) AS topic_share
FROM matched_records JOIN record_hashtags USING (record_id)
GROUP BY subreddit, hashtag
QUALIFY place <= 10
