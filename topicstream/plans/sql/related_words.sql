-- Each word's five companions of the highest pointwise mutual information.
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS records FROM record_words
),
strengths AS (
    SELECT a.word, b.word AS related_word, count(*) AS together,
        ln(count(*) * (SELECT count(*) FROM english_records) / (a.records * b.records)) AS strength
    FROM uses AS a JOIN uses AS b ON a.record_id = b.record_id AND a.word <> b.word
    GROUP BY a.word, b.word, a.records, b.records
    HAVING together >= 5
)
SELECT word,
    row_number() OVER (
        PARTITION BY word ORDER BY round(strength, 10) DESC, related_word
    )::INT AS place,
    related_word, together, strength
FROM strengths
QUALIFY place <= 5
