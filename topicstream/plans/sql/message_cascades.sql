-- Each message's root, found by walking down from the roots. Cycles are never reached.
WITH RECURSIVE parents AS (
    SELECT message_id, parent_id FROM messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, record_id) = 1
),
rooted (message_id, root_id, depth, root_seen) AS (
    SELECT message_id, coalesce(parent_id, message_id), (parent_id IS NOT NULL)::INT,
        parent_id IS NULL
    FROM parents
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT message_id FROM parents)
    UNION ALL
    SELECT parents.message_id, root_id, depth + 1, root_seen
    FROM rooted JOIN parents ON parents.parent_id = rooted.message_id
)
SELECT message_id, root_id, depth, root_seen,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS cascade_size
FROM parents LEFT JOIN rooted USING (message_id)
