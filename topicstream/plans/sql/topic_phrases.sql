-- Each topic's ten recurring two-word phrases of the highest weight.
WITH weighted AS (
    SELECT a.subreddit, a.word || ' ' || b.word AS phrase, count(*) AS occurrences,
        count(*) * ln(
            (SELECT count(*) FROM topic_word_counts) / count(*) OVER (PARTITION BY a.word, b.word)
        ) AS weight
    FROM post_words AS a
    JOIN post_words AS b ON a.post_row = b.post_row AND a.word_position + 1 = b.word_position
    GROUP BY a.subreddit, a.word, b.word
)
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY round(weight, 6) DESC, phrase
    )::INT AS place,
    phrase, occurrences, weight
FROM weighted
WHERE occurrences >= 2
QUALIFY place <= 10
