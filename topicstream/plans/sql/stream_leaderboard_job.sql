-- The ten stored topics with the most matched message lines.
SELECT row_number() OVER (ORDER BY count(label) DESC, subreddit)::INT AS place,
    subreddit, count(label) AS message_count
FROM stored_totals LEFT JOIN stream_classify_job ON matched AND label = subreddit
GROUP BY subreddit
QUALIFY place <= 10
