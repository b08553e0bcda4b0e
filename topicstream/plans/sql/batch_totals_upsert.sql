-- The stored totals after those of the dumps are written over them.
SELECT subreddit,
    coalesce(run.word_count, stored.word_count) AS word_count,
    CASE
        WHEN run.word_count IS NULL THEN 'kept'
        WHEN stored.word_count IS NULL THEN 'inserted'
        ELSE 'replaced'
    END AS outcome
FROM dump_totals AS run FULL JOIN stored_totals AS stored USING (subreddit)
