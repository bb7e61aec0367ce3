-- Trades in the hour before the minute after the latest trade, both ends included.
SELECT * FROM agg_trades
WHERE trade_time >= (SELECT date_trunc('minute', max(trade_time)) + INTERVAL 1 MINUTE FROM agg_trades) - INTERVAL 60 MINUTE
  AND trade_time <= (SELECT date_trunc('minute', max(trade_time)) + INTERVAL 1 MINUTE FROM agg_trades)
