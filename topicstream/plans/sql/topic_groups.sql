-- Topics connected by chains of similarity 0.15 or more.
WITH RECURSIVE reachable (origin, subreddit) AS (
    SELECT subreddit, subreddit FROM topic_word_counts
    UNION
    SELECT origin, neighbour
    FROM reachable JOIN topic_cosines USING (subreddit)
    WHERE round(similarity, 10) >= 0.15
)
SELECT subreddit, min(origin) AS group_name, count(*) AS group_size FROM reachable GROUP BY ALL
