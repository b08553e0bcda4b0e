-- Each author's runs of records with pauses of at most half an hour.
WITH paused AS (
    SELECT user_id, message_id, created_at,
        epoch_us(created_at) - lag(epoch_us(created_at)) OVER (
            PARTITION BY user_id ORDER BY created_at
        ) > 1800 * 1000000 AS follows_pause
    FROM messages
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY created_at) AS pauses
    FROM paused
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(DISTINCT message_id) AS message_count
FROM numbered
GROUP BY user_id, pauses
