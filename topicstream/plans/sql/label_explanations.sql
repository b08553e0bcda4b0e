-- The three words that add most to each matched record's score.
SELECT record_id,
    row_number() OVER (
        PARTITION BY record_id ORDER BY round(weight, 10) DESC, word
    )::INT AS place,
    subreddit, word, weight AS contribution
FROM matched_records
JOIN record_words USING (record_id)
JOIN stored_index_entries USING (word, subreddit)
QUALIFY place <= 3
