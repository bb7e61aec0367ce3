-- The last 100 messages of the trades stream by seq, newest first.
SELECT CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank, seq, stream, received_at, data
FROM feed_log WHERE stream = 'trades'
QUALIFY rank <= 100
