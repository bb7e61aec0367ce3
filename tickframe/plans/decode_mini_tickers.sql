-- Typed rows of every 24hrMiniTicker message of the trades stream.
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object)
SELECT seq,
  make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time,
  json_extract_string(data, '$.s') AS symbol,
  TRY_CAST(json_extract_string(data, '$.c') AS DOUBLE) AS close,
  TRY_CAST(json_extract_string(data, '$.o') AS DOUBLE) AS open,
  TRY_CAST(json_extract_string(data, '$.h') AS DOUBLE) AS high,
  TRY_CAST(json_extract_string(data, '$.l') AS DOUBLE) AS low,
  TRY_CAST(json_extract_string(data, '$.v') AS DOUBLE) AS volume,
  TRY_CAST(json_extract_string(data, '$.q') AS DOUBLE) AS quote_volume
FROM o
WHERE stream = 'trades' AND json_extract_string(data, '$.e') = '24hrMiniTicker'
