-- The records that got a topic, with their time of writing in UTC.
SELECT messages.*, user_name, label AS subreddit, score, created_at AT TIME ZONE 'UTC' AS written
FROM messages JOIN classify_messages USING (record_id)
WHERE matched
