-- The ten leading topics at the end of every hour in which a record arrived.
WITH hour_ends AS (
    SELECT list(DISTINCT
        (date_trunc('hour', received_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC'
    ) AS instants
    FROM messages
),
standings AS (
    SELECT as_of, slots.subreddit, count(record_id) AS message_count
    FROM (
        SELECT subreddit, unnest((SELECT instants FROM hour_ends)) AS as_of FROM stored_totals
    ) AS slots
    LEFT JOIN matched_records AS seen ON seen.subreddit = slots.subreddit AND received_at < as_of
    GROUP BY ALL
)
SELECT as_of,
    row_number() OVER (
        PARTITION BY as_of ORDER BY message_count DESC, subreddit
    )::INT AS place,
    subreddit, message_count
FROM standings
QUALIFY place <= 10
