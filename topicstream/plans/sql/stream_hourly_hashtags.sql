-- Each hour's ten most used hashtags.
WITH hourly AS (
    SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        hashtag, count(*) AS record_count
    FROM messages JOIN record_hashtags USING (record_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start,
    row_number() OVER (
        PARTITION BY hour_start ORDER BY record_count DESC, hashtag
    )::INT AS place,
    hashtag, record_count
FROM hourly
QUALIFY place <= 10
