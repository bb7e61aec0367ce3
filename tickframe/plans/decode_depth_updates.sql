-- One row per depth update, side and level among the first five entries.
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object),
d AS (SELECT * FROM o WHERE stream = 'trades' AND json_extract_string(data, '$.e') = 'depthUpdate')
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'bid' AS side, CAST(1 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.b[0][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.b[0][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.b[0]') IS NOT NULL
UNION ALL
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'bid' AS side, CAST(2 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.b[1][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.b[1][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.b[1]') IS NOT NULL
UNION ALL
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'bid' AS side, CAST(3 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.b[2][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.b[2][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.b[2]') IS NOT NULL
UNION ALL
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'bid' AS side, CAST(4 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.b[3][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.b[3][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.b[3]') IS NOT NULL
UNION ALL
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'bid' AS side, CAST(5 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.b[4][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.b[4][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.b[4]') IS NOT NULL
UNION ALL
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'ask' AS side, CAST(1 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.a[0][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.a[0][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.a[0]') IS NOT NULL
UNION ALL
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'ask' AS side, CAST(2 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.a[1][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.a[1][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.a[1]') IS NOT NULL
UNION ALL
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'ask' AS side, CAST(3 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.a[2][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.a[2][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.a[2]') IS NOT NULL
UNION ALL
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'ask' AS side, CAST(4 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.a[3][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.a[3][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.a[3]') IS NOT NULL
UNION ALL
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.U') AS BIGINT) AS first_update_id, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS last_update_id, TRY_CAST(json_extract_string(data, '$.pu') AS BIGINT) AS pu,
    'ask' AS side, CAST(5 AS INTEGER) AS level,
    TRY_CAST(json_extract_string(data, '$.a[4][0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.a[4][1]') AS DOUBLE) AS quantity
  FROM d WHERE json_extract(data, '$.a[4]') IS NOT NULL
