-- Each record's distinct lower-cased hashtags.
SELECT DISTINCT record_id, lower(tag) AS hashtag
FROM (SELECT record_id, unnest(hashtags) AS tag FROM messages)
WHERE tag <> ''
