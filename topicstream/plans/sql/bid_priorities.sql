-- The twenty topics with the most impressions in the last week, scaled by their growth.
WITH arrivals AS (
    SELECT message_id, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_day FROM messages
),
ages AS (
    SELECT message_id, (SELECT max(arrival_day) FROM arrivals) - min(arrival_day) AS age
    FROM arrivals
    GROUP BY message_id
),
different AS (
    SELECT subreddit, age, coalesce(max(user_info.followers_count), 0) AS followers
    FROM matched_records JOIN ages USING (message_id)
    WHERE age < 14
    GROUP BY subreddit, message_id, age
),
expected AS (
    SELECT subreddit,
        count(*) FILTER (age < 7) AS message_count,
        count(*) FILTER (age >= 7) AS previous_count,
        coalesce(sum(followers) FILTER (age < 7), 0)::BIGINT AS impressions,
        (message_count + 10) / (previous_count + 10) AS growth,
        impressions * growth AS expected_impressions
    FROM different
    GROUP BY subreddit
)
SELECT row_number() OVER (ORDER BY expected_impressions DESC, subreddit)::INT AS place, *
FROM expected
QUALIFY place <= 20
