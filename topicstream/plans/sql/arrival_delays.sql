-- Each receiver's records that arrived longer after their writing than an allowance.
SELECT receiver, allowance_seconds, count(*) AS record_count,
    count(*) FILTER (delay > allowance_seconds * 1000000) AS late_count,
    late_count / record_count AS late_share
FROM (
    SELECT receiver, epoch_us(received_at) - epoch_us(created_at) AS delay,
        unnest([10, 60, 600, 3600, 86400, 259200]::BIGINT[]) AS allowance_seconds
    FROM messages
    WHERE created_at IS NOT NULL
)
GROUP BY receiver, allowance_seconds
