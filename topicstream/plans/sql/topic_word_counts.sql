-- Posts, words and different words per topic.
SELECT subreddit, post_count, count(word) AS word_count, count(DISTINCT word) AS distinct_words,
    count(*) OVER () AS known_topics
FROM (SELECT subreddit, count(*) AS post_count FROM usable_posts GROUP BY ALL)
LEFT JOIN post_words USING (subreddit)
GROUP BY subreddit, post_count
