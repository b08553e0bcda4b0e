-- The records that get a label, with their text in printable ASCII.
SELECT *, user_info.name AS user_name,
    regexp_replace(text, '[^\x09-\x0D\x20-\x7E]', '', 'g') AS clean_text
FROM messages
WHERE lang = 'en' AND text IS NOT NULL
