-- The forum lines that the batch job accepts.
SELECT * FROM parsed_post_lines WHERE subreddit IS NOT NULL AND body IS NOT NULL
