-- Every user's id and name.
SELECT id, username FROM users
