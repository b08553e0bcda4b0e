-- The distinct words that are looked up for each English message line.
SELECT DISTINCT *
FROM (
    SELECT line_id, unnest(regexp_extract_all(
        lower(regexp_replace(text, '[^\x09-\x0D\x20-\x7E]', '', 'g')), '\w+'
    )) AS word
    FROM parsed_message_lines
    WHERE lang = 'en'
)
ANTI JOIN stop_words USING (word)
