-- Hourly candles per symbol, windows aligned to the epoch.
WITH b AS (
  SELECT *, epoch_us(trade_time) - (epoch_us(trade_time) % 3600000000) AS start_us FROM agg_trades)
SELECT symbol,
  make_timestamp(start_us) AT TIME ZONE 'UTC' AS open_time,
  make_timestamp(start_us + 3600000000 - 1000) AT TIME ZONE 'UTC' AS close_time,
  first(price ORDER BY trade_time, agg_trade_id, seq) AS open,
  max(price) AS high, min(price) AS low,
  last(price ORDER BY trade_time, agg_trade_id, seq) AS close,
  sum(quantity) AS volume, sum(price * quantity) AS quote_volume,
  sum(last_trade_id - first_trade_id + 1) AS trade_count,
  coalesce(sum(CASE WHEN NOT is_buyer_maker THEN quantity END), 0.0) AS taker_buy_volume,
  coalesce(sum(CASE WHEN NOT is_buyer_maker THEN price * quantity END), 0.0) AS taker_buy_quote_volume
FROM b GROUP BY symbol, start_us
