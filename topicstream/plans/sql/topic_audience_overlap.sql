-- The authors that every two topics share.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit) AS authors FROM author_interests
)
SELECT a.subreddit AS topic_a, b.subreddit AS topic_b,
    a.authors AS authors_a, b.authors AS authors_b, count(*) AS shared_authors,
    count(*) / (a.authors + b.authors - count(*)) AS overlap
FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.authors, b.authors
