-- Each author's main topic and the entropy of their topics.
SELECT user_id, sum(records)::BIGINT AS message_count, count(*) AS topic_count,
    first(subreddit ORDER BY records DESC, subreddit) AS main_topic,
    max(share) AS main_share, sum(share * ln(1 / share)) AS entropy
FROM (SELECT *, records / sum(records) OVER (PARTITION BY user_id) AS share FROM author_interests)
GROUP BY ALL
