-- Every landing record, in deliveries of at most 100 within its stream.
SELECT seq, stream, received_at, data,
  (row_number() OVER (PARTITION BY stream ORDER BY seq) - 1) // 100 AS batch
FROM feed_log
