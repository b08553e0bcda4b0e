-- Forum lines by dump and verdict.
WITH checked AS (
    SELECT dump_name, CASE
        WHEN payload = '' THEN 'blank'
        WHEN object IS NULL THEN 'malformed'
        WHEN subreddit IS NULL THEN 'no_subreddit'
        WHEN body IS NULL THEN 'no_body'
        ELSE 'accepted'
    END AS status
    FROM parsed_post_lines
)
SELECT dump_name, status, count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dump_name) AS line_share
FROM checked
GROUP BY dump_name, status
