-- Outcomes of labelling under twelve settings.
WITH settings AS (
    SELECT candidates, unnest([0, 1000, 15000, 100000])::BIGINT AS min_words
    FROM (SELECT unnest([1, 3, 10]) AS candidates)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_id ORDER BY round(score, 10) DESC, subreddit
    ) AS place
    FROM record_scores LEFT JOIN stored_totals USING (subreddit)
),
winners AS (
    SELECT candidates, min_words, record_id, arg_min(subreddit, place) AS topic
    FROM settings JOIN ranked ON place <= candidates AND word_count > min_words
    GROUP BY ALL
)
SELECT candidates, min_words,
    count(topic) AS matched_records,
    (SELECT count(DISTINCT record_id) FROM record_scores) - count(topic) AS too_small,
    (SELECT count(DISTINCT record_id) FROM record_words ANTI JOIN record_scores USING (record_id))
        AS no_known_word,
    (SELECT count(*) FROM english_records ANTI JOIN record_words USING (record_id)) AS no_words,
    count(DISTINCT topic) AS topics_used
FROM settings LEFT JOIN winners USING (candidates, min_words)
GROUP BY candidates, min_words
