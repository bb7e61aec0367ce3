-- Newest 100 aggTrade messages by seq, decoded, with rejected ones dropped after the limit.
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object),
newest AS (
  SELECT *, CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank
  FROM o WHERE stream = 'trades' AND json_extract_string(data, '$.e') = 'aggTrade'
  QUALIFY rank <= 100),
d AS (SELECT rank, json_extract_string(data, '$.e') AS event_type,
    make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time,
    json_extract_string(data, '$.s') AS symbol,
    TRY_CAST(json_extract_string(data, '$.a') AS BIGINT) AS agg_trade_id,
    TRY_CAST(json_extract_string(data, '$.p') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.q') AS DOUBLE) AS quantity,
    TRY_CAST(json_extract_string(data, '$.f') AS BIGINT) AS first_trade_id,
    TRY_CAST(json_extract_string(data, '$.l') AS BIGINT) AS last_trade_id,
    make_timestamp(TRY_CAST(json_extract_string(data, '$.T') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS trade_time,
    CASE WHEN json_type(data, '$.m') = 'BOOLEAN' THEN CAST(json_extract(data, '$.m') AS BOOLEAN) END AS is_buyer_maker FROM newest)
SELECT rank, event_type, strftime(event_time AT TIME ZONE 'UTC', '%a, %d %b %Y %H:%M:%S GMT') AS event_time, symbol, agg_trade_id, price, quantity,
  first_trade_id, last_trade_id, strftime(trade_time AT TIME ZONE 'UTC', '%a, %d %b %Y %H:%M:%S GMT') AS trade_time, is_buyer_maker
FROM d WHERE event_type IS NOT NULL AND event_time IS NOT NULL AND symbol IS NOT NULL AND agg_trade_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND first_trade_id IS NOT NULL AND last_trade_id IS NOT NULL AND trade_time IS NOT NULL AND is_buyer_maker IS NOT NULL
