-- Each message's own topic, handed down to the responses below it that have none.
WITH RECURSIVE firsts AS (
    SELECT message_id, parent_id, CASE WHEN matched THEN label END AS own_topic
    FROM messages LEFT JOIN classify_messages USING (record_id)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, record_id) = 1
),
placed (message_id, subreddit, source_id, hops) AS (
    SELECT message_id, own_topic, message_id, 0 FROM firsts WHERE own_topic IS NOT NULL
    UNION ALL
    SELECT firsts.message_id, subreddit, source_id, hops + 1
    FROM placed JOIN firsts ON firsts.parent_id = placed.message_id AND own_topic IS NULL
)
SELECT message_id, subreddit, source_id, hops
FROM firsts LEFT JOIN placed USING (message_id)
