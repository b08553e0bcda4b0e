-- One row per occurrence of a word in an accepted forum line.
SELECT *
FROM (
    SELECT dump_name, subreddit, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+')) AS word
    FROM dump_posts
)
ANTI JOIN stop_words USING (word)
