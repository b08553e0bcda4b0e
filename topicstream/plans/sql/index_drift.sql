-- Stored against fresh frequencies, per topic.
SELECT subreddit,
    count(*) FILTER (stored.frequency IS NOT NULL AND fresh.frequency IS NOT NULL) AS shared_words,
    count(*) FILTER (stored.frequency IS NULL) AS new_words,
    count(*) FILTER (fresh.frequency IS NULL) AS lost_words,
    sum(abs(coalesce(stored.frequency, 0) - coalesce(fresh.frequency, 0))) / 2 AS distance
FROM stored_index_entries AS stored FULL JOIN term_frequencies AS fresh USING (word, subreddit)
GROUP BY subreddit
