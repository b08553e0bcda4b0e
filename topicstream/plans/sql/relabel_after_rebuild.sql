-- Records by their label under the stored tables and under a rebuild from the posts.
WITH ranked AS (
    SELECT record_id, subreddit, row_number() OVER (
        PARTITION BY record_id ORDER BY round(sum(weight), 10) DESC, subreddit
    ) AS place
    FROM record_words JOIN topic_vectors USING (word)
    GROUP BY record_id, subreddit
),
verdicts AS (
    SELECT record_id, arg_min(subreddit, place) FILTER (place <= 3 AND is_large) AS topic
    FROM ranked
    LEFT JOIN (
        SELECT subreddit, 500 * word_count > sum(word_count) OVER () AS is_large
        FROM topic_word_counts
    ) USING (subreddit)
    GROUP BY ALL
)
SELECT label AS old_label,
    CASE
        WHEN topic IS NOT NULL THEN topic
        WHEN record_id IN (SELECT record_id FROM verdicts)
            THEN 'No match the threshould constraints'
        WHEN record_id IN (SELECT record_id FROM record_words) THEN 'No matched'
        ELSE 'No matched reddit'
    END AS new_label,
    count(*) AS record_count
FROM classify_messages LEFT JOIN verdicts USING (record_id)
GROUP BY ALL
