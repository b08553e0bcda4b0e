-- Each day's twenty words that grew most since the day before.
WITH daily AS (
    SELECT (created_at AT TIME ZONE 'UTC')::DATE AS event_day, word, count(*) AS record_count
    FROM record_words JOIN messages USING (record_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
),
lifted AS (
    SELECT today.*, coalesce(earlier.record_count, 0) AS previous_count,
        (today.record_count + 10) / (previous_count + 10) AS lift
    FROM daily AS today
    LEFT JOIN daily AS earlier
        ON earlier.word = today.word AND earlier.event_day + 1 = today.event_day
)
SELECT event_day,
    row_number() OVER (
        PARTITION BY event_day ORDER BY round(lift, 8) DESC, word
    )::INT AS place,
    word, record_count, previous_count, lift
FROM lifted
QUALIFY place <= 20
