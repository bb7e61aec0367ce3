-- Typed rows of every compositeIndex message of the trades stream.
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object)
SELECT seq,
  make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time,
  json_extract_string(data, '$.s') AS symbol,
  TRY_CAST(json_extract_string(data, '$.p') AS DOUBLE) AS index_price
FROM o
WHERE stream = 'trades' AND json_extract_string(data, '$.e') = 'compositeIndex'
