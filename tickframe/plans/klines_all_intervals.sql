-- Candles of all fifteen exchange intervals; weeks start Monday, 1M is the UTC calendar month.
WITH iv0(interval, minutes, offset_us) AS (VALUES
  ('1m', 1, 0), ('3m', 3, 0), ('5m', 5, 0), ('15m', 15, 0), ('30m', 30, 0), ('1h', 60, 0),
  ('2h', 120, 0), ('4h', 240, 0), ('6h', 360, 0), ('8h', 480, 0), ('12h', 720, 0), ('1d', 1440, 0),
  ('3d', 4320, 0), ('1w', 10080, 345600000000), ('1M', NULL, 0)),
iv AS (SELECT interval, CAST(minutes AS BIGINT) AS minutes, CAST(offset_us AS BIGINT) AS offset_us FROM iv0),
t AS (SELECT *, epoch_us(trade_time) AS us, date_trunc('month', trade_time AT TIME ZONE 'UTC') AS month_start
      FROM agg_trades),
b AS (
  SELECT iv.interval, t.*,
    CASE WHEN iv.minutes IS NULL THEN epoch_us(t.month_start)
         ELSE t.us - ((((t.us - iv.offset_us) % (iv.minutes * 60000000)) + iv.minutes * 60000000)
                      % (iv.minutes * 60000000)) END AS start_us,
    CASE WHEN iv.minutes IS NULL THEN epoch_us(t.month_start + INTERVAL 1 MONTH)
         ELSE NULL END AS month_end_us,
    iv.minutes
  FROM t CROSS JOIN iv)
SELECT interval, symbol,
  make_timestamp(start_us) AT TIME ZONE 'UTC' AS open_time,
  make_timestamp(coalesce(max(month_end_us), start_us + max(minutes) * 60000000) - 1000) AT TIME ZONE 'UTC' AS close_time,
  first(price ORDER BY trade_time, agg_trade_id, seq) AS open,
  max(price) AS high, min(price) AS low,
  last(price ORDER BY trade_time, agg_trade_id, seq) AS close,
  sum(quantity) AS volume, sum(price * quantity) AS quote_volume,
  sum(last_trade_id - first_trade_id + 1) AS trade_count,
  coalesce(sum(CASE WHEN NOT is_buyer_maker THEN quantity END), 0.0) AS taker_buy_volume,
  coalesce(sum(CASE WHEN NOT is_buyer_maker THEN price * quantity END), 0.0) AS taker_buy_quote_volume
FROM b GROUP BY interval, symbol, start_us
