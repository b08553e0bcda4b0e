-- The integers in each message line that name its message, its author and what it refers to.
SELECT line_id, text, found[1] AS message_id, found[2] AS user_id, found[3] AS followers,
    found[4] AS reshared_id, found[5] AS deleted_id
FROM (
    SELECT *, [
        CASE WHEN json_type(field) LIKE '%BIGINT' THEN TRY_CAST(field AS BIGINT) END
        FOR field IN json_extract(object, [
            '$.id', '$.user.id', '$.user.followers_count', '$.retweeted_status.id',
            '$.delete.status.id'
        ])
    ] AS found
    FROM parsed_message_lines
)
