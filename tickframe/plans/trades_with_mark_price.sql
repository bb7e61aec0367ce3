-- Every trade with the last mark price of its symbol at or before its time.
WITH m AS (
  SELECT seq, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log WHERE stream = 'trades'),
o AS (SELECT * FROM m WHERE is_object),
d AS (
  SELECT seq, json_extract_string(data, '$.s') AS symbol,
    make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS mark_time,
    TRY_CAST(json_extract_string(data, '$.p') AS DOUBLE) AS mark_price,
    TRY_CAST(json_extract_string(data, '$.r') AS DOUBLE) AS funding_rate
  FROM o WHERE json_extract_string(data, '$.e') = 'markPriceUpdate'),
marks AS (
  SELECT * FROM d WHERE symbol IS NOT NULL AND mark_time IS NOT NULL AND mark_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, mark_time ORDER BY seq DESC) = 1)
SELECT t.symbol, t.agg_trade_id, t.trade_time, t.price, t.quantity, t.seq,
  k.mark_time, k.mark_price, k.funding_rate,
  CASE WHEN k.mark_price <> 0 THEN (t.price - k.mark_price) / k.mark_price END AS premium
FROM agg_trades t ASOF LEFT JOIN marks k ON t.symbol = k.symbol AND t.trade_time >= k.mark_time
