-- The distinct words that are looked up for each English record.
SELECT DISTINCT *
FROM (
    SELECT record_id, unnest(regexp_extract_all(lower(clean_text), '\w+')) AS word
    FROM english_records
)
ANTI JOIN stop_words USING (word)
