-- How the stored tables, and those after a run over all dumps, label the judged messages.
WITH totals AS (
    SELECT 'current' AS store_version, subreddit, word_count FROM stored_totals
    UNION ALL
    SELECT 'candidate', subreddit, word_count FROM batch_totals_upsert
),
entries AS (
    SELECT 'current' AS store_version, word, subreddit, weight FROM stored_index_entries
    UNION ALL
    SELECT 'candidate', word, subreddit, frequency
        * ln((SELECT count(*) FROM batch_totals_upsert) / count(*) OVER (PARTITION BY word))
    FROM batch_index_upsert
),
stores (store_version, index_words) AS (
    SELECT 'current', count(*) FROM stored_index
    UNION ALL
    SELECT 'candidate', count(*)
    FROM (SELECT word FROM stored_index UNION SELECT word FROM batch_index_upsert)
),
ranked AS (
    SELECT store_version, record_id, subreddit, row_number() OVER (
        PARTITION BY store_version, record_id ORDER BY round(sum(weight), 10) DESC, subreddit
    ) AS place
    FROM judged_records JOIN record_words USING (record_id) JOIN entries USING (word)
    GROUP BY store_version, record_id, subreddit
),
winners AS (
    SELECT store_version, record_id, arg_min(subreddit, place) AS topic
    FROM ranked JOIN totals USING (store_version, subreddit)
    WHERE place <= 3 AND word_count > 15000
    GROUP BY ALL
),
outcomes AS (
    SELECT store_version, record_id, topic, topic IS NOT DISTINCT FROM verdict AS is_right,
        sum(is_right::INT) OVER (PARTITION BY record_id) AS right_stores
    FROM stores CROSS JOIN judged_records LEFT JOIN winners USING (store_version, record_id)
),
counted AS (
    SELECT store_version, index_words,
        (
            SELECT count(*) FROM totals
            WHERE totals.store_version = stores.store_version AND word_count > 15000
        ) AS qualifying_topics,
        count(record_id) AS judged_count, count(topic) AS matched_count,
        count(*) FILTER (is_right) AS right_count,
        count(*) FILTER (is_right AND right_stores = 1) AS sole_right_count
    FROM stores LEFT JOIN outcomes USING (store_version)
    GROUP BY store_version, index_words
)
SELECT *, (store_version = 'candidate') = (
    SELECT max(judged_count) > 0
        AND max(right_count) FILTER (store_version = 'candidate') = max(right_count)
    FROM counted
) AS in_use
FROM counted
