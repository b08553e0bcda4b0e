-- Later posts by their true topic and the one that an index of the earlier posts predicts.
WITH early_words AS (
    SELECT * FROM post_words WHERE created_at < TIMESTAMPTZ '2024-01-15 00:00:00+00'
),
late_words AS (
    SELECT DISTINCT post_row, word
    FROM post_words WHERE created_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
),
totals AS (
    SELECT subreddit, count(word) AS word_count, count(*) OVER () AS known_topics
    FROM (
        SELECT DISTINCT subreddit
        FROM usable_posts WHERE created_at < TIMESTAMPTZ '2024-01-15 00:00:00+00'
    )
    LEFT JOIN early_words USING (subreddit)
    GROUP BY subreddit
),
weights AS (
    SELECT word, subreddit,
        count(*) / word_count * ln(known_topics / count(*) OVER (PARTITION BY word)) AS weight
    FROM early_words JOIN totals USING (subreddit)
    GROUP BY word, subreddit, word_count, known_topics
),
ranked AS (
    SELECT post_row, subreddit, row_number() OVER (
        PARTITION BY post_row ORDER BY round(sum(weight), 10) DESC, subreddit
    ) AS place
    FROM late_words JOIN weights USING (word)
    GROUP BY post_row, subreddit
),
verdicts AS (
    SELECT post_row, arg_min(subreddit, place) FILTER (place <= 3 AND is_large) AS topic
    FROM ranked
    LEFT JOIN (
        SELECT subreddit, 500 * word_count > sum(word_count) OVER () AS is_large FROM totals
    ) USING (subreddit)
    GROUP BY ALL
)
SELECT subreddit, topic AS predicted, count(*) AS post_count
FROM usable_posts LEFT JOIN verdicts USING (post_row)
WHERE created_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
GROUP BY ALL
