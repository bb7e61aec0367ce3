-- The user named like the user with the smallest id (exact match).
SELECT id, username FROM users
WHERE username = (SELECT username FROM users ORDER BY id LIMIT 1)
LIMIT 1
