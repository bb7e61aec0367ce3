-- One-day trailing statistics of one symbol; avg_price rounded half up on the exact decimal mean.
WITH w AS (
  SELECT * FROM agg_trades
  WHERE symbol = upper('axousdt')
    AND trade_time >= (SELECT date_trunc('minute', max(trade_time)) + INTERVAL 1 MINUTE FROM agg_trades) - INTERVAL 1440 MINUTE
    AND trade_time <= (SELECT date_trunc('minute', max(trade_time)) + INTERVAL 1 MINUTE FROM agg_trades)),
a AS (
  SELECT sum(CAST(price AS DECIMAL(38,10))) AS s, count(*) AS n,
         sum(CAST(quantity AS DECIMAL(38,10))) AS q, min(price) AS lo, max(price) AS hi
  FROM w)
SELECT upper('axousdt') AS symbol, CAST(1440 AS INTEGER) AS interval_minutes,
  CASE WHEN n > 0 THEN
    CAST((CAST(s * 10000000000 AS HUGEINT) * 200 + n * 10000000000) // (2 * n * 10000000000) AS DOUBLE) / 100.0
  END AS avg_price,
  CAST(round(q, 4) AS DOUBLE) AS volume, n AS trade_count, lo AS low_price, hi AS high_price
FROM a
