-- Each word's occurrences in a topic and its share of the topic's words.
SELECT word, subreddit, count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS frequency
FROM post_words
GROUP BY word, subreddit
