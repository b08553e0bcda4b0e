-- All stored topics ranked by their matched records.
SELECT subreddit,
    row_number() OVER (ORDER BY count(record_id) DESC, subreddit)::INT AS place,
    count(record_id) AS message_count,
    count(record_id) / greatest(sum(count(record_id)) OVER (), 1) AS message_share
FROM stored_totals LEFT JOIN matched_records USING (subreddit)
GROUP BY subreddit
