-- Page 2 (rows 21 to 40) of the leaderboard with the page count.
WITH p AS (
  SELECT captured_at, symbol AS Symbol,
    TRY_CAST(lastPrice AS DOUBLE) AS LastPrice, TRY_CAST(priceChangePercent AS DOUBLE) AS Ret,
    TRY_CAST(weightedAvgPrice AS DOUBLE) AS VWAP, TRY_CAST(openPrice AS DOUBLE) AS Open,
    TRY_CAST(highPrice AS DOUBLE) AS High, TRY_CAST(lowPrice AS DOUBLE) AS Low,
    TRY_CAST(trunc(TRY_CAST(quoteVolume AS DOUBLE)) AS BIGINT) AS Amt,
    strftime(make_timestamp(openTime * 1000), '%Y-%m-%d %H:%M:%S') AS OpenTime,
    strftime(make_timestamp(closeTime * 1000), '%Y-%m-%d %H:%M:%S') AS CloseTime
  FROM ticker_snapshots
  WHERE captured_at = (SELECT max(captured_at) FROM ticker_snapshots)),
b AS (
  SELECT CAST(row_number() OVER (ORDER BY Amt DESC, Symbol) AS INTEGER) AS rank, Symbol, LastPrice, Ret, VWAP, Open, High, Low, Amt, OpenTime, CloseTime
  FROM p WHERE ends_with(Symbol, 'USDT') AND Amt IS NOT NULL
  QUALIFY rank <= 100)
SELECT CAST(ceil((SELECT count(*) FROM b) / 20.0) AS INTEGER) AS page_count, *
FROM b WHERE rank BETWEEN 21 AND 40
