-- Every record of the trades stream in seq order with its delivery batch of 100.
SELECT seq, stream, received_at, data, (row_number() OVER (ORDER BY seq) - 1) // 100 AS batch
FROM feed_log WHERE stream = 'trades'
