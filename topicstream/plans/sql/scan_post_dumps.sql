-- The accepted forum lines as typed posts.
SELECT dump_name,
    CASE WHEN json_type(object, '$.id') LIKE '%BIGINT'
        THEN TRY_CAST(object ->> '$.id' AS BIGINT) END AS post_id,
    CASE
        WHEN regexp_full_match((object -> '$.created_utc')::VARCHAR, '-?[0-9]+|"[0-9]+"')
        THEN try(to_timestamp((object ->> '$.created_utc')::BIGINT))
    END AS created_at,
    subreddit, body
FROM dump_posts
