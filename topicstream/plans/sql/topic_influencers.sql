-- Each topic's ten authors with the most different responders.
WITH authors AS (
    SELECT own.subreddit, own.user_id,
        count(DISTINCT own.message_id) AS message_count,
        count(DISTINCT response.message_id) AS response_count,
        count(DISTINCT response.user_id) AS responder_count
    FROM matched_records AS own
    LEFT JOIN messages AS response
        ON response.parent_id = own.message_id AND response.user_id <> own.user_id
    WHERE own.user_id IS NOT NULL
    GROUP BY ALL
)
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY responder_count DESC, response_count DESC, user_id
    )::INT AS place,
    user_id, message_count, response_count, responder_count
FROM authors
QUALIFY place <= 10
