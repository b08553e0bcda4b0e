-- Each topic's five forum authors with the most votes.
WITH single_posts AS (
    SELECT subreddit, author_id, post_id, coalesce(max(votes), 0) AS votes
    FROM posts
    WHERE subreddit IS NOT NULL AND author_id IS NOT NULL
    GROUP BY ALL
)
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY sum(votes) DESC, author_id
    )::INT AS place,
    author_id, count(*) AS post_count, sum(votes)::BIGINT AS vote_sum
FROM single_posts
GROUP BY subreddit, author_id
QUALIFY place <= 5
