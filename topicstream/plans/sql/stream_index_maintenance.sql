-- Streamed counts end up equal to a single build.
SELECT * FROM term_frequencies
