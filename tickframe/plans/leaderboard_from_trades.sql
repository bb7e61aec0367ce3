-- Top 100 USDT symbols by truncated 24-hour quote volume, computed from trades.
WITH w AS (
  SELECT * FROM agg_trades
  WHERE trade_time >= (SELECT date_trunc('minute', max(trade_time)) + INTERVAL 1 MINUTE FROM agg_trades) - INTERVAL 24 HOUR
    AND trade_time < (SELECT date_trunc('minute', max(trade_time)) + INTERVAL 1 MINUTE FROM agg_trades)),
a AS (
  SELECT symbol,
    first(price ORDER BY trade_time, agg_trade_id, seq) AS openPrice,
    last(price ORDER BY trade_time, agg_trade_id, seq) AS lastPrice,
    last(quantity ORDER BY trade_time, agg_trade_id, seq) AS lastQty,
    max(price) AS highPrice, min(price) AS lowPrice,
    sum(quantity) AS volume, sum(price * quantity) AS quoteVolume,
    epoch_us(min(trade_time)) // 1000 AS openTime, epoch_us(max(trade_time)) // 1000 AS closeTime,
    first(agg_trade_id ORDER BY trade_time, agg_trade_id, seq) AS firstId,
    last(agg_trade_id ORDER BY trade_time, agg_trade_id, seq) AS lastId,
    sum(last_trade_id - first_trade_id + 1) AS count
  FROM w GROUP BY symbol),
t AS (
  SELECT symbol, lastPrice - openPrice AS priceChange,
    CAST(round(CAST(100.0 * (lastPrice - openPrice) / openPrice AS DECIMAL(38,12)), 3) AS DOUBLE) AS priceChangePercent,
    CASE WHEN volume <> 0 THEN quoteVolume / volume END AS weightedAvgPrice,
    lastPrice, lastQty, openPrice, highPrice, lowPrice, volume, quoteVolume,
    openTime, closeTime, firstId, lastId, count
  FROM a),
p AS (
  SELECT symbol AS Symbol, lastPrice AS LastPrice, priceChangePercent AS Ret, weightedAvgPrice AS VWAP,
    openPrice AS Open, highPrice AS High, lowPrice AS Low,
    TRY_CAST(trunc(quoteVolume) AS BIGINT) AS Amt,
    strftime(make_timestamp(openTime * 1000), '%Y-%m-%d %H:%M:%S') AS OpenTime,
    strftime(make_timestamp(closeTime * 1000), '%Y-%m-%d %H:%M:%S') AS CloseTime
  FROM t WHERE ends_with(symbol, 'USDT'))
SELECT CAST(row_number() OVER (ORDER BY Amt DESC, Symbol) AS INTEGER) AS rank, Symbol, LastPrice, Ret, VWAP, Open, High, Low, Amt, OpenTime, CloseTime
FROM p WHERE Amt IS NOT NULL
QUALIFY rank <= 100
