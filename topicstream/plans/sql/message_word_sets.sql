-- Each English record's clean text and sorted words.
SELECT record_id, user_name, clean_text, coalesce(words, []) AS words
FROM english_records
LEFT JOIN (
    SELECT record_id, list(word ORDER BY word) AS words FROM record_words GROUP BY ALL
) USING (record_id)
