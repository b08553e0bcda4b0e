-- The index that one run over all dumps writes.
SELECT word, subreddit,
    row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, subreddit)::INT AS place,
    count(*) / word_count AS frequency,
    word_count
FROM dump_words JOIN dump_totals USING (subreddit)
GROUP BY word, subreddit, word_count
