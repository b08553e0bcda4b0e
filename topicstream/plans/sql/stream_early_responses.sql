-- Originals paired with the responses of their first hour.
SELECT original.record_id AS original_record, response.record_id AS response_record,
    original.message_id,
    (epoch_us(response.created_at) - epoch_us(original.created_at)) // 1000000 AS delay_seconds
FROM messages AS original JOIN messages AS response ON response.parent_id = original.message_id
WHERE original.kind = 'original'
    AND epoch_us(response.created_at) - epoch_us(original.created_at) BETWEEN 0 AND 3600000000
