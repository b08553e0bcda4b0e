-- Each known topic's lines that stand, that a notice deletes, and that reshare a deleted message.
WITH states AS (
    SELECT label AS subreddit,
        CASE
            WHEN message_id IN (SELECT deleted_id FROM line_numbers) THEN 'deleted'
            WHEN reshared_id IN (SELECT deleted_id FROM line_numbers) THEN 'withdrawn'
            ELSE 'standing'
        END AS state
    FROM stream_classify_job JOIN line_numbers USING (line_id)
    WHERE matched
)
SELECT subreddit,
    count(*) FILTER (state = 'standing') AS message_count,
    count(*) FILTER (state = 'deleted') AS deleted_count,
    count(*) FILTER (state = 'withdrawn') AS withdrawn_count
FROM stored_totals LEFT JOIN states USING (subreddit)
GROUP BY subreddit
