-- Typed rows of every continuous_kline message of the trades stream.
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object)
SELECT seq,
  make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time,
  json_extract_string(data, '$.ps') AS pair,
  json_extract_string(data, '$.ct') AS contract_type,
  make_timestamp(TRY_CAST(json_extract_string(data, '$.k.t') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS open_time,
  make_timestamp(TRY_CAST(json_extract_string(data, '$.k.T') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS close_time,
  json_extract_string(data, '$.k.i') AS interval,
  TRY_CAST(json_extract_string(data, '$.k.o') AS DOUBLE) AS open,
  TRY_CAST(json_extract_string(data, '$.k.c') AS DOUBLE) AS close,
  TRY_CAST(json_extract_string(data, '$.k.h') AS DOUBLE) AS high,
  TRY_CAST(json_extract_string(data, '$.k.l') AS DOUBLE) AS low,
  TRY_CAST(json_extract_string(data, '$.k.v') AS DOUBLE) AS volume,
  TRY_CAST(json_extract_string(data, '$.k.q') AS DOUBLE) AS quote_volume
FROM o
WHERE stream = 'trades' AND json_extract_string(data, '$.e') = 'continuous_kline'
