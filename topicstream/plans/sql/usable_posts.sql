-- Posts with a topic and a body, each row numbered because post_id repeats.
SELECT row_number() OVER () AS post_row, *,
    regexp_extract_all(lower(body), '[\p{L}\p{N}_]+') AS tokens
FROM posts
WHERE subreddit IS NOT NULL AND body IS NOT NULL
