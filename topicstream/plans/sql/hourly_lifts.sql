-- Each topic's messages per hour, against its mean of the 24 hours before.
WITH hourly AS (
    SELECT date_trunc('hour', written) AS utc_hour, subreddit, count(*) AS message_count
    FROM matched_records WHERE written IS NOT NULL GROUP BY ALL
)
SELECT this.utc_hour, this.subreddit, this.message_count,
    coalesce(sum(earlier.message_count), 0) / 24 AS baseline,
    (this.message_count + 1) / (baseline + 1) AS lift
FROM hourly AS this
LEFT JOIN hourly AS earlier
    ON earlier.subreddit = this.subreddit
    AND earlier.utc_hour >= this.utc_hour - INTERVAL 24 HOURS
    AND earlier.utc_hour < this.utc_hour
GROUP BY this.utc_hour, this.subreddit, this.message_count
