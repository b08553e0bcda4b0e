-- Runs of hours with five messages or more and thrice the topic's mean of the day before the run.
WITH RECURSIVE busy AS (
    SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY utc_hour) AS step
    FROM hourly_lifts
    WHERE message_count >= 5
        AND utc_hour >= (SELECT min(utc_hour) FROM hourly_lifts) + INTERVAL 24 HOURS
),
walked (subreddit, step, utc_hour, message_count, run) AS (
    SELECT DISTINCT subreddit, 0::BIGINT, NULL::TIMESTAMP, 0::BIGINT,
        NULL::STRUCT(began TIMESTAMP, held DOUBLE)
    FROM busy
    UNION ALL
    SELECT busy.subreddit, busy.step, busy.utc_hour, busy.message_count,
        CASE
            WHEN busy.utc_hour = walked.utc_hour + INTERVAL 1 HOUR
                AND round((busy.message_count + 1) / (run.held + 1), 8) >= 3 THEN run
            WHEN round(lift, 8) >= 3 THEN {'began': busy.utc_hour, 'held': baseline}
        END
    FROM walked JOIN busy ON busy.subreddit = walked.subreddit AND busy.step = walked.step + 1
)
SELECT subreddit,
    min(utc_hour) AT TIME ZONE 'UTC' AS burst_start,
    (max(utc_hour) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS burst_end,
    sum(walked.message_count)::BIGINT AS message_count,
    max((walked.message_count + 1) / (run.held + 1)) AS peak_lift
FROM walked
WHERE run IS NOT NULL
GROUP BY subreddit, run
