-- Places 2 to 10 of the message lines, labelled against an index of the dumps.
WITH weights AS (
    SELECT word, subreddit, frequency * ln(
        (SELECT count(*) FROM dump_totals) / count(*) OVER (PARTITION BY word)
    ) AS weight
    FROM batch_index_job
),
ranked AS (
    SELECT line_id, subreddit, row_number() OVER (
        PARTITION BY line_id ORDER BY round(sum(weight), 10) DESC, subreddit
    ) AS place
    FROM line_words JOIN weights USING (word)
    GROUP BY line_id, subreddit
),
verdicts AS (
    SELECT line_id, arg_min(subreddit, place) FILTER (place <= 3 AND is_large) AS topic
    FROM ranked
    LEFT JOIN (
        SELECT subreddit, 500 * word_count > sum(word_count) OVER () AS is_large FROM dump_totals
    ) USING (subreddit)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY count(topic) DESC, subreddit)::INT AS place,
    subreddit, count(topic) AS message_count
FROM dump_totals LEFT JOIN verdicts ON topic = subreddit
GROUP BY subreddit
QUALIFY place BETWEEN 2 AND 10
