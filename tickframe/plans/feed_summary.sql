-- Length and seq range of each named stream, with the configured maximum.
WITH s(stream) AS (VALUES ('trades'), ('cn_stock')),
a AS (SELECT stream, count(*) AS length, min(seq) AS first_id, max(seq) AS last_id FROM feed_log GROUP BY stream)
SELECT s.stream, coalesce(a.length, 0) AS length, a.first_id, a.last_id, CAST(2000 AS INTEGER) AS max_size
FROM s LEFT JOIN a ON s.stream = a.stream
