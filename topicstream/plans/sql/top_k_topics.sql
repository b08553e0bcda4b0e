-- Each record's three best topics.
SELECT record_id,
    row_number() OVER (
        PARTITION BY record_id ORDER BY round(score, 10) DESC, subreddit
    )::INT AS place,
    subreddit, score, coalesce(word_count > 15000, false) AS qualifies
FROM record_scores LEFT JOIN stored_totals USING (subreddit)
QUALIFY place <= 3
