-- The lines that the feed publishes.
SELECT payload FROM parsed_message_lines WHERE text IS NOT NULL AND lang = 'en'
