-- Each word's inverse topic frequency.
SELECT word, sum(occurrences)::BIGINT AS occurrences, count(*) AS topic_count,
    ln((SELECT count(*) FROM topic_word_counts) / count(*)) AS weight
FROM term_frequencies
GROUP BY word
