-- Frequency times inverse topic frequency, by word and topic of the posts.
SELECT word, subreddit, term_frequencies.occurrences, frequency * weight AS weight
FROM term_frequencies JOIN term_weights USING (word)
