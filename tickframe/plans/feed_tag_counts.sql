-- Messages per stream and kind with their seq range.
WITH m AS (
  SELECT seq, stream, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
bad AS (
  SELECT seq, stream, CASE WHEN stream IN ('trades', 'cn_stock') THEN 'invalid_json' ELSE 'other' END AS kind
  FROM m WHERE NOT is_object),
k AS (
  SELECT seq, stream,
    CASE
      WHEN stream NOT IN ('trades', 'cn_stock') THEN 'other'
      WHEN stream = 'trades' THEN
        CASE WHEN json_type(data, '$.e') = 'VARCHAR' THEN
               CASE WHEN json_extract_string(data, '$.e') IN ('aggTrade', 'markPriceUpdate', 'kline', 'depthUpdate', 'bookTicker', 'continuous_kline', '24hrMiniTicker', '24hrTicker', 'liquidationOrder', 'compositeIndex') THEN json_extract_string(data, '$.e') ELSE 'unknown' END
             ELSE 'untagged' END
      ELSE
        CASE WHEN coalesce(json_type(data, '$.cmd_id') IN ('UBIGINT', 'BIGINT'), false) THEN
               CASE TRY_CAST(json_extract_string(data, '$.cmd_id') AS BIGINT)
                 WHEN 20003 THEN 'heartbeat' WHEN 22003 THEN 'subscription' ELSE 'book' END
             ELSE 'untagged' END
    END AS kind
  FROM m WHERE is_object),
a AS (SELECT * FROM k UNION ALL SELECT * FROM bad)
SELECT stream, kind, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM a GROUP BY stream, kind
