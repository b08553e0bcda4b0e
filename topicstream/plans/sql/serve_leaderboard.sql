-- The page's snapshot without its leader.
SELECT place, subreddit, message_count
FROM published_leaderboards
WHERE category = 'tweet_count_web' AND place > 1
