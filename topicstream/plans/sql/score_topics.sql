-- Each record's scores for the ten largest topics.
SELECT *
FROM record_scores
WHERE subreddit IN (SELECT subreddit FROM stored_totals ORDER BY word_count DESC, subreddit LIMIT 10)
