-- Tagged futures messages with their kind.
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object),
t AS (SELECT seq, CASE WHEN json_type(data, '$.e') = 'VARCHAR' THEN json_extract_string(data, '$.e') END AS event_type, data FROM o WHERE stream = 'trades')
SELECT seq, event_type, CASE WHEN event_type IN ('aggTrade', 'markPriceUpdate', 'kline', 'depthUpdate', 'bookTicker', 'continuous_kline', '24hrMiniTicker', '24hrTicker', 'liquidationOrder', 'compositeIndex') THEN event_type ELSE 'unknown' END AS kind, data
FROM t WHERE event_type IS NOT NULL
