-- Matched records in hour-long windows that start every quarter of an hour.
SELECT to_timestamp(900 * quarter) AS window_start, subreddit,
    to_timestamp(900 * quarter + 3600) AS window_end, count(*) AS message_count
FROM (
    SELECT subreddit, floor(epoch(created_at) / 900) - unnest(range(4)) AS quarter
    FROM matched_records
    WHERE created_at IS NOT NULL
)
GROUP BY ALL
