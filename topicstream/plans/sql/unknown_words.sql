-- Message words under which the stored index lists no topic.
SELECT word, count(*) AS record_count, count(DISTINCT user_id) AS author_count,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM record_words JOIN messages USING (record_id) ANTI JOIN stored_index_entries USING (word)
GROUP BY ALL
