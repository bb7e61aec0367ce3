-- Trades at least 0.5 % above the lowest or below the highest price of the five minutes up to them.
WITH t AS (
  SELECT * FROM agg_trades QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY seq) = 1),
r AS (
  SELECT symbol, agg_trade_id, trade_time, price, min(price) OVER w AS low_price, max(price) OVER w AS high_price
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY trade_time RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW)),
p AS (
  SELECT *, 100 * (price - low_price) / nullif(low_price, 0) AS rise_percent,
    100 * (high_price - price) / nullif(high_price, 0) AS fall_percent
  FROM r)
SELECT * FROM p WHERE rise_percent >= 0.5 OR fall_percent >= 0.5
