-- Each topic's five nearest topics.
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY round(similarity, 10) DESC, neighbour
    )::INT AS place,
    neighbour, similarity
FROM topic_cosines
QUALIFY place <= 5
