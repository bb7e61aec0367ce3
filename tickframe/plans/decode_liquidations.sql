-- Typed rows of every liquidationOrder message of the trades stream.
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object)
SELECT seq,
  make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time,
  json_extract_string(data, '$.o.s') AS symbol,
  json_extract_string(data, '$.o.S') AS side,
  json_extract_string(data, '$.o.o') AS order_type,
  json_extract_string(data, '$.o.f') AS liquidation_type,
  TRY_CAST(json_extract_string(data, '$.o.p') AS DOUBLE) AS price,
  TRY_CAST(json_extract_string(data, '$.o.q') AS DOUBLE) AS quantity,
  make_timestamp(TRY_CAST(json_extract_string(data, '$.o.T') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS trade_time
FROM o
WHERE stream = 'trades' AND json_extract_string(data, '$.e') = 'liquidationOrder'
