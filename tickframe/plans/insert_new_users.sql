-- The user table after registering the signup requests.
WITH first AS (
  SELECT username FROM signup_requests
  WHERE username <> ''
  QUALIFY row_number() OVER (PARTITION BY username ORDER BY requested_at, request_id) = 1),
fresh AS (
  SELECT username FROM first f
  WHERE length(username) <= 80 AND NOT EXISTS (SELECT 1 FROM users u WHERE u.username = f.username))
SELECT id, username FROM users
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY username) AS id, username
FROM fresh
