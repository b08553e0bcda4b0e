-- Each word's entry from the last dump that uses it, beside its topics' final totals.
WITH counts AS (
    SELECT dump_name, word, subreddit, count(*) AS occurrences FROM dump_words GROUP BY ALL
),
totals AS (
    SELECT dump_name, subreddit, coalesce(sum(occurrences), 0)::BIGINT AS word_count
    FROM (SELECT DISTINCT dump_name, subreddit FROM dump_posts)
    LEFT JOIN counts USING (dump_name, subreddit)
    GROUP BY ALL
),
final_totals AS (
    SELECT subreddit, arg_max(word_count, dump_name) AS word_count FROM totals GROUP BY ALL
)
SELECT word, subreddit, dump_name, occurrences / totals.word_count AS frequency,
    final_totals.word_count
FROM counts JOIN totals USING (dump_name, subreddit) JOIN final_totals USING (subreddit)
QUALIFY dump_name = max(dump_name) OVER (PARTITION BY word)
