-- Authors of twenty messages or more, three in ten of them in one minute of the half hour, or half
-- of them after nearly the same pause as the message before.
WITH written AS (
    SELECT user_id, message_id, min(created_at) AT TIME ZONE 'UTC' AS utc
    FROM messages
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
paused AS (
    SELECT *, floor(epoch(utc)) - lag(floor(epoch(utc))) OVER in_day AS pause
    FROM written
    WINDOW in_day AS (PARTITION BY user_id, utc::DATE ORDER BY utc, message_id)
),
paced AS (
    SELECT *, (minute(utc) % 30)::INT AS slot,
        count(*) OVER (PARTITION BY user_id, slot) AS in_slot,
        pause > 0 AND 20 * abs(pause - lag(pause) OVER in_day) <= pause AS is_steady
    FROM paused
    WINDOW in_day AS (PARTITION BY user_id, utc::DATE ORDER BY utc, message_id)
)
SELECT user_id, count(*) AS message_count,
    first(slot ORDER BY in_slot DESC, slot) AS usual_minute,
    max(in_slot) / message_count AS usual_share,
    avg(pause) FILTER (is_steady) AS period_seconds,
    count(*) FILTER (is_steady) / message_count AS steady_share
FROM paced
GROUP BY user_id
HAVING message_count >= 20 AND (usual_share >= 0.3::DOUBLE OR steady_share >= 0.5)
