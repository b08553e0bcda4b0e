-- Who has responded to whom.
SELECT DISTINCT parent_user_id, user_id FROM messages WHERE user_id <> parent_user_id
