-- The stored words that list a topic without a total or without posts.
WITH staying AS (
    SELECT subreddit, true AS stays
    FROM stored_totals
    WHERE subreddit IN (SELECT subreddit FROM usable_posts UNION SELECT subreddit FROM dump_posts)
),
shortened AS (
    SELECT word, list(subreddit ORDER BY subreddit) FILTER (stays IS NULL) AS removed_topics,
        count(stays)::INT AS topic_count
    FROM stored_index_entries LEFT JOIN staying USING (subreddit)
    GROUP BY word
    HAVING count(stays) < count(*)
)
SELECT *, CASE WHEN topic_count = 0 THEN 'deleted' ELSE 'rewritten' END AS outcome,
    ln((SELECT count(*) FROM staying) / nullif(topic_count, 0)) AS weight
FROM shortened
