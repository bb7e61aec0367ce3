-- Closed candles of the exchange beside the same figures from trades, each counted once.
WITH k AS (
  WITH m AS (
    SELECT seq, stream, received_at, data,
      CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
           THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
    FROM feed_log),
  o AS (SELECT * FROM m WHERE is_object)
  SELECT seq,
    make_timestamp(TRY_CAST(json_extract_string(data, '$.E') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS event_time,
    json_extract_string(data, '$.s') AS symbol,
    make_timestamp(TRY_CAST(json_extract_string(data, '$.k.t') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS open_time,
    make_timestamp(TRY_CAST(json_extract_string(data, '$.k.T') AS BIGINT) * 1000) AT TIME ZONE 'UTC' AS close_time,
    json_extract_string(data, '$.k.s') AS kline_symbol,
    json_extract_string(data, '$.k.i') AS interval,
    TRY_CAST(json_extract_string(data, '$.k.f') AS BIGINT) AS first_trade_id,
    TRY_CAST(json_extract_string(data, '$.k.L') AS BIGINT) AS last_trade_id,
    TRY_CAST(json_extract_string(data, '$.k.o') AS DOUBLE) AS open,
    TRY_CAST(json_extract_string(data, '$.k.c') AS DOUBLE) AS close,
    TRY_CAST(json_extract_string(data, '$.k.h') AS DOUBLE) AS high,
    TRY_CAST(json_extract_string(data, '$.k.l') AS DOUBLE) AS low,
    TRY_CAST(json_extract_string(data, '$.k.v') AS DOUBLE) AS volume,
    TRY_CAST(json_extract_string(data, '$.k.n') AS BIGINT) AS trade_count,
    CASE WHEN json_type(data, '$.k.x') = 'BOOLEAN' THEN CAST(json_extract(data, '$.k.x') AS BOOLEAN) END AS is_closed,
    TRY_CAST(json_extract_string(data, '$.k.q') AS DOUBLE) AS quote_volume,
    TRY_CAST(json_extract_string(data, '$.k.V') AS DOUBLE) AS taker_buy_volume,
    TRY_CAST(json_extract_string(data, '$.k.Q') AS DOUBLE) AS taker_buy_quote_volume
  FROM o
  WHERE stream = 'trades' AND json_extract_string(data, '$.e') = 'kline'),
stated AS (
  SELECT * FROM k
  WHERE is_closed AND kline_symbol IS NOT NULL AND interval IS NOT NULL
    AND open_time IS NOT NULL AND close_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kline_symbol, interval, open_time ORDER BY seq DESC) = 1),
t AS (SELECT * FROM agg_trades QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY seq) = 1),
c AS (
  SELECT s.kline_symbol AS symbol, s.interval, s.open_time, any_value(s.close_time) AS close_time,
    any_value(s.open) AS open, any_value(s.high) AS high, any_value(s.low) AS low, any_value(s.close) AS close,
    any_value(s.volume) AS volume, any_value(s.trade_count) AS trade_count,
    first(t.price ORDER BY t.trade_time, t.agg_trade_id, t.seq) AS own_open, max(t.price) AS own_high,
    min(t.price) AS own_low, last(t.price ORDER BY t.trade_time, t.agg_trade_id, t.seq) AS own_close,
    coalesce(sum(t.quantity), 0.0) AS own_volume,
    coalesce(sum(t.last_trade_id - t.first_trade_id + 1), 0) AS own_trade_count
  FROM stated s LEFT JOIN t ON t.symbol = s.kline_symbol AND t.trade_time >= s.open_time
    AND epoch_us(t.trade_time) < epoch_us(s.close_time) + 1000
  GROUP BY ALL)
SELECT *, CASE WHEN own_open IS NULL THEN 'no_trades'
  WHEN open = own_open AND high = own_high AND low = own_low AND close = own_close AND trade_count = own_trade_count
    AND abs(volume - own_volume) <= 1e-6 * abs(volume) THEN 'match' ELSE 'differs' END AS status
FROM c
