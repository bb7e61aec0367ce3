-- Each symbol's UTC day: candle, last mark price and funding rate, and liquidated value a side.
WITH t AS (
  SELECT * FROM agg_trades QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY seq) = 1),
c AS (
  SELECT symbol, CAST(make_timestamp(epoch_us(trade_time)) AS DATE) AS day,
    first(price ORDER BY trade_time, agg_trade_id, seq) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY trade_time, agg_trade_id, seq) AS close, sum(quantity) AS volume,
    sum(price * quantity) AS quote_volume, sum(last_trade_id - first_trade_id + 1) AS trade_count
  FROM t GROUP BY ALL),
f AS (
  SELECT seq, data, json_extract_string(data, '$.e') AS e
  FROM feed_log
  WHERE stream = 'trades' AND CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
    THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END),
p AS (
  SELECT seq, json_extract_string(data, '$.s') AS symbol, TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) AS ms,
    TRY_CAST(json_extract_string(data, '$.p') AS DOUBLE) AS mark_price,
    TRY_CAST(json_extract_string(data, '$.r') AS DOUBLE) AS funding_rate
  FROM f WHERE e = 'markPriceUpdate'),
m AS (
  SELECT symbol, CAST(make_timestamp(ms * 1000) AS DATE) AS day, mark_price, funding_rate
  FROM p WHERE symbol IS NOT NULL AND ms IS NOT NULL AND mark_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY ms DESC, seq DESC) = 1),
o AS (
  SELECT DISTINCT data, json_extract_string(data, '$.o.s') AS symbol, json_extract_string(data, '$.o.S') AS side,
    TRY_CAST(json_extract_string(data, '$.o.T') AS BIGINT) AS ms,
    TRY_CAST(json_extract_string(data, '$.o.p') AS DOUBLE) * TRY_CAST(json_extract_string(data, '$.o.q') AS DOUBLE) AS value
  FROM f WHERE e = 'liquidationOrder'),
l AS (
  SELECT symbol, CAST(make_timestamp(ms * 1000) AS DATE) AS day,
    sum(value) FILTER (side = 'SELL') AS long_liquidated, sum(value) FILTER (side = 'BUY') AS short_liquidated
  FROM o WHERE symbol IS NOT NULL AND ms IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT symbol, day, open, high, low, close, coalesce(volume, 0) AS volume, coalesce(quote_volume, 0) AS quote_volume,
  coalesce(trade_count, 0) AS trade_count, mark_price, funding_rate,
  coalesce(long_liquidated, 0) AS long_liquidated, coalesce(short_liquidated, 0) AS short_liquidated
FROM c FULL JOIN m USING (symbol, day) FULL JOIN l USING (symbol, day)
