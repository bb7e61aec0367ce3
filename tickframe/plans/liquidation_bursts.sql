-- Runs of a symbol's liquidations, each less than 30 minutes after the one before.
WITH l AS (
  WITH m AS (
    SELECT seq, stream, received_at, data,
      CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
           THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
    FROM feed_log),
  o AS (SELECT * FROM m WHERE is_object)
  SELECT seq, data,
    make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time,
    json_extract_string(data, '$.o.s') AS symbol,
    json_extract_string(data, '$.o.S') AS side,
    json_extract_string(data, '$.o.o') AS order_type,
    json_extract_string(data, '$.o.f') AS liquidation_type,
    TRY_CAST(json_extract_string(data, '$.o.p') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(data, '$.o.q') AS DOUBLE) AS quantity,
    make_timestamp(TRY_CAST(json_extract_string(data, '$.o.T') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS trade_time
  FROM o
  WHERE stream = 'trades' AND json_extract_string(data, '$.e') = 'liquidationOrder'),
orders AS (
  SELECT * FROM l
  WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY data ORDER BY seq) = 1),
marked AS (
  SELECT *, CASE WHEN trade_time - lag(trade_time) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM orders WINDOW w AS (PARTITION BY symbol ORDER BY trade_time)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY symbol ORDER BY trade_time) AS run FROM marked)
SELECT symbol, min(trade_time) AS start_time, max(trade_time) AS end_time, count(*) AS orders,
  min(price) AS low_price, max(price) AS high_price,
  coalesce(sum(price * quantity) FILTER (side = 'SELL'), 0.0) AS sell_value,
  coalesce(sum(price * quantity) FILTER (side = 'BUY'), 0.0) AS buy_value
FROM runs GROUP BY symbol, run
