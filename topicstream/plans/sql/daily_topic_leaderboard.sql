-- Each day's ten leading topics with their place of the day before.
WITH daily AS (
    SELECT written::DATE AS event_day,
        row_number() OVER (
            PARTITION BY written::DATE ORDER BY count(*) DESC, subreddit
        )::INT AS place,
        subreddit, count(*) AS message_count
    FROM matched_records
    WHERE written IS NOT NULL
    GROUP BY written::DATE, subreddit
)
SELECT today.*, earlier.place AS previous_place
FROM daily AS today
LEFT JOIN daily AS earlier
    ON earlier.subreddit = today.subreddit AND earlier.event_day + 1 = today.event_day
WHERE today.place <= 10
