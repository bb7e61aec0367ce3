-- Newest mark price of every symbol (greatest event_time, then seq).
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object),
d AS (
  SELECT seq, make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time, json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.p') AS DOUBLE) AS mark_price, TRY_CAST(json_extract_string(data, '$.i') AS DOUBLE) AS estimated_settle_price,
    TRY_CAST(json_extract_string(data, '$.r') AS DOUBLE) AS funding_rate, make_timestamp(TRY_CAST(json_extract_string(data, '$.T') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS next_funding_time
  FROM o WHERE stream = 'trades' AND json_extract_string(data, '$.e') = 'markPriceUpdate')
SELECT symbol, event_time, mark_price, estimated_settle_price, funding_rate, next_funding_time, seq
FROM d WHERE symbol IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, seq DESC) = 1
