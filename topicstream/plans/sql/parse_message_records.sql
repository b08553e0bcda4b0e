-- The message lines that have a text, as typed records.
SELECT line_id,
    CASE WHEN json_type(object, '$.id') LIKE '%BIGINT'
        THEN TRY_CAST(object ->> '$.id' AS BIGINT) END AS message_id,
    CASE WHEN regexp_full_match((object -> '$.timestamp_ms')::VARCHAR, '"[0-9]+"')
        THEN try(epoch_ms((object ->> '$.timestamp_ms')::BIGINT)) AT TIME ZONE 'UTC'
    END AS created_at,
    CASE WHEN json_type(object, '$.user.id') LIKE '%BIGINT'
        THEN TRY_CAST(object ->> '$.user.id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(object, '$.user.name') = 'VARCHAR'
        THEN object ->> '$.user.name' END AS user_name,
    lang, text,
    CASE WHEN json_type(object, '$.entities.hashtags') = 'ARRAY' THEN [
        CASE WHEN json_type(tag, '$.text') = 'VARCHAR' THEN tag ->> '$.text' END
        FOR tag IN json_extract(object, '$.entities.hashtags[*]')
    ] END AS hashtags
FROM parsed_message_lines
WHERE text IS NOT NULL
