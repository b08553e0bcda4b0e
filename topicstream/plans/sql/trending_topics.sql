-- Each hour's three topics furthest above their mean of the 24 hours before.
SELECT utc_hour AT TIME ZONE 'UTC' AS hour_start,
    row_number() OVER (
        PARTITION BY utc_hour ORDER BY round(lift, 8) DESC, subreddit
    )::INT AS place,
    subreddit, message_count, baseline, lift
FROM hourly_lifts
QUALIFY place <= 3
