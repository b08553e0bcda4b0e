-- Words of the full text that are not among those looked up.
WITH full_words AS (
    SELECT DISTINCT record_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word
    FROM english_records
)
SELECT word, count(*) AS record_count, word IN (SELECT word FROM stored_index) AS indexed
FROM full_words ANTI JOIN stop_words USING (word) ANTI JOIN record_words USING (record_id, word)
GROUP BY word
