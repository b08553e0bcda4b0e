-- Each topic's twenty words of the highest weight.
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY round(weight, 10) DESC, word
    )::INT AS place,
    word, occurrences, weight
FROM topic_vectors
QUALIFY place <= 20
