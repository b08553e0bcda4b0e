-- The first record of each message on which most readers agree, if it is English.
WITH verdicts AS (
    SELECT message_id, subreddit AS verdict
    FROM message_judgements
    GROUP BY message_id, subreddit
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY message_id)
)
SELECT record_id, verdict
FROM messages JOIN verdicts USING (message_id)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, record_id) = 1
    AND lang = 'en' AND text IS NOT NULL
