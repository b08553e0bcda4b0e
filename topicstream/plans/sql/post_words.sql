-- One row per occurrence of a word in a post.
SELECT *
FROM (
    SELECT post_row, subreddit, created_at,
        unnest(tokens) AS word, generate_subscripts(tokens, 1) AS word_position
    FROM usable_posts
)
ANTI JOIN stop_words USING (word)
