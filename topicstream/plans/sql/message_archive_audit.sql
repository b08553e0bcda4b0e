-- Message lines and their bytes by archive and verdict.
SELECT archive_name,
    CASE
        WHEN payload = '' THEN 'blank'
        WHEN object IS NULL THEN 'malformed'
        WHEN text IS NULL THEN 'no_text'
        WHEN lang IS NULL THEN 'no_lang'
        WHEN lang <> 'en' THEN 'other_lang'
        ELSE 'accepted'
    END AS status,
    count(*) AS line_count,
    sum(strlen(raw_line))::BIGINT AS byte_count
FROM parsed_message_lines
GROUP BY ALL
