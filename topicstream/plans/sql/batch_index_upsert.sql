-- The stored index after the dumps' words get new entries.
SELECT word, subreddit, frequency,
    CASE WHEN word IN (SELECT word FROM stored_index) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM batch_index_job
UNION ALL
SELECT word, subreddit, frequency, 'kept'
FROM stored_index_entries ANTI JOIN batch_index_job USING (word)
