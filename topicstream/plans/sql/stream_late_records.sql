-- Records written more than ten minutes before something that arrived earlier.
SELECT record_id, message_id,
    max(created_at) OVER (
        ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS stream_time,
    (epoch_us(stream_time) - epoch_us(created_at)) // 1000000 AS behind_seconds
FROM messages
QUALIFY epoch_us(stream_time) - epoch_us(created_at) > 600 * 1000000
