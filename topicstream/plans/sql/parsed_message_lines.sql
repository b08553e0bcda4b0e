-- Each raw message line with its JSON object, if it is one, its text and its language.
SELECT *,
    CASE WHEN json_type(object, '$.text') = 'VARCHAR' THEN object ->> '$.text' END AS text,
    CASE WHEN json_type(object, '$.lang') = 'VARCHAR' THEN object ->> '$.lang' END AS lang
FROM (
    SELECT *, CASE WHEN payload LIKE '{%' AND json_valid(payload) THEN payload::JSON END AS object
    FROM (
        SELECT *, regexp_replace(raw_line, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g') AS payload
        FROM message_lines
    )
)
