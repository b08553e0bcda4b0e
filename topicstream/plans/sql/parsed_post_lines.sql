-- Each raw forum line with its JSON object, if it is one, and the two fields that the index needs.
SELECT *,
    CASE WHEN json_type(object, '$.subreddit') = 'VARCHAR'
        THEN object ->> '$.subreddit' END AS subreddit,
    CASE WHEN json_type(object, '$.body') = 'VARCHAR' THEN object ->> '$.body' END AS body
FROM (
    SELECT *, CASE WHEN payload LIKE '{%' AND json_valid(payload) THEN payload::JSON END AS object
    FROM (
        SELECT *, regexp_replace(raw_line, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g') AS payload
        FROM post_lines
    )
)
