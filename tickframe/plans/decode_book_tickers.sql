-- Typed rows of every bookTicker message of the trades stream.
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object)
SELECT seq,
  TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS update_id,
  json_extract_string(data, '$.s') AS symbol,
  TRY_CAST(json_extract_string(data, '$.b') AS DOUBLE) AS bid_price,
  TRY_CAST(json_extract_string(data, '$.B') AS DOUBLE) AS bid_size,
  TRY_CAST(json_extract_string(data, '$.a') AS DOUBLE) AS ask_price,
  TRY_CAST(json_extract_string(data, '$.A') AS DOUBLE) AS ask_size
FROM o
WHERE stream = 'trades' AND json_extract_string(data, '$.e') = 'bookTicker'
