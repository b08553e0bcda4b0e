-- Each post's words in text order.
SELECT post_id, subreddit, coalesce(words, []) AS words, coalesce(len(words), 0)::INT AS word_count
FROM usable_posts
LEFT JOIN (
    SELECT post_row, list(word ORDER BY word_position) AS words FROM post_words GROUP BY ALL
) USING (post_row)
