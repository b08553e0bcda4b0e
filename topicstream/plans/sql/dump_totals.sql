-- Words per topic over all dumps, wordless topics included.
SELECT subreddit, count(word) AS word_count
FROM (SELECT DISTINCT subreddit FROM dump_posts)
LEFT JOIN dump_words USING (subreddit)
GROUP BY ALL
