-- Each topic's records by hour of the day, against the rhythm of all topics.
WITH timed AS (
    SELECT record_id, subreddit, hour(written) AS hour_of_day
    FROM matched_records WHERE written IS NOT NULL
),
counts AS (
    SELECT subreddit, hour_of_day::INT AS hour_of_day, count(record_id) AS message_count
    FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT subreddit FROM timed))
    LEFT JOIN timed USING (subreddit, hour_of_day)
    GROUP BY ALL
)
SELECT *,
    message_count / sum(message_count) OVER (PARTITION BY subreddit) AS hour_share,
    hour_share * sum(message_count) OVER ()
        / nullif(sum(message_count) OVER (PARTITION BY hour_of_day), 0) AS lift
FROM counts
