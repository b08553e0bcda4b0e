-- What the stored index holds for each topic of either stored table.
SELECT subreddit, word_count,
    count(word) AS indexed_words,
    count(word) FILTER (topic_count = 1) AS exclusive_words,
    coalesce(sum(frequency), 0) AS frequency_sum,
    CASE
        WHEN word_count IS NULL THEN 'missing_total'
        WHEN count(word) = 0 THEN 'unindexed'
        ELSE 'present'
    END AS status
FROM stored_totals FULL JOIN stored_index_entries USING (subreddit)
GROUP BY subreddit, word_count
