-- Different responses by the topic of their parent and by their own.
SELECT parent.subreddit, response.subreddit AS response_topic,
    count(DISTINCT (response.message_id, response.parent_id)) AS response_count,
    response_count / sum(response_count) OVER (PARTITION BY parent.subreddit) AS response_share
FROM matched_records AS parent
JOIN matched_records AS response ON response.parent_id = parent.message_id
GROUP BY parent.subreddit, response.subreddit
