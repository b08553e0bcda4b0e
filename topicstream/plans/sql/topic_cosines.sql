-- The positive cosines between topics, in both directions.
WITH units AS (
    SELECT word, subreddit,
        weight / sqrt(sum(weight * weight) OVER (PARTITION BY subreddit)) AS weight
    FROM topic_vectors
    WHERE weight > 0
)
SELECT a.subreddit, b.subreddit AS neighbour, sum(a.weight * b.weight) AS similarity
FROM units AS a JOIN units AS b ON a.word = b.word AND a.subreddit <> b.subreddit
GROUP BY ALL
