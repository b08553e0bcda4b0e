-- Records by receiver and hour of arrival.
SELECT receiver,
    date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS record_count,
    count(text) FILTER (lang = 'en') AS english_count,
    coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes
FROM messages
GROUP BY ALL
