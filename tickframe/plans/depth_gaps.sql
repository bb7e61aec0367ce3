-- Depth updates that don't follow on the update before them.
WITH m AS (
  SELECT seq, stream, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object AND stream = 'trades'),
d AS (
  SELECT seq, json_extract_string(data, '$.s') AS symbol,
    make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id,
    TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id,
    TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu
  FROM o WHERE json_extract_string(data, '$.e') = 'depthUpdate'),
once AS (
  SELECT * FROM d
  WHERE symbol IS NOT NULL AND first_update_id IS NOT NULL AND last_update_id IS NOT NULL AND pu IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, last_update_id ORDER BY seq) = 1),
chain AS (SELECT *, lag(last_update_id) OVER (PARTITION BY symbol ORDER BY last_update_id) AS previous_update_id FROM once)
SELECT symbol, previous_update_id, pu, first_update_id, last_update_id, event_time, seq
FROM chain WHERE pu <> previous_update_id
