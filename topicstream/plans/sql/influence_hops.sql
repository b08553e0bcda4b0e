-- The nearest of the ten most answered accounts, by breadth-first search.
WITH RECURSIVE reached (user_id, hops, seed_id) USING KEY (user_id) AS (
    (
        SELECT parent_user_id, 0, parent_user_id
        FROM response_links
        GROUP BY parent_user_id
        ORDER BY count(*) DESC, parent_user_id
        LIMIT 10
    )
    UNION ALL
    SELECT link.user_id, min(reached.hops) + 1, min(reached.seed_id)
    FROM reached JOIN response_links AS link ON link.parent_user_id = reached.user_id
    WHERE link.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY link.user_id
)
SELECT * FROM reached
