-- Each record's score for every topic that one of its words lists.
SELECT record_id, subreddit, sum(weight) AS score
FROM record_words JOIN stored_index_entries USING (word)
GROUP BY ALL
