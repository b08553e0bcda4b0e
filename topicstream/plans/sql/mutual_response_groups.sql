-- Accounts connected by chains of two-way responses.
WITH RECURSIVE partners AS (
    SELECT user_id, parent_user_id AS partner FROM response_links
    INTERSECT
    SELECT parent_user_id, user_id FROM response_links
),
reachable (origin, user_id) AS (
    SELECT user_id, user_id FROM partners
    UNION
    SELECT origin, partner FROM reachable JOIN partners USING (user_id)
)
SELECT user_id, partner_count, min(origin) AS group_id, count(*) AS group_size
FROM reachable
JOIN (SELECT user_id, count(*) AS partner_count FROM partners GROUP BY ALL) USING (user_id)
GROUP BY ALL
