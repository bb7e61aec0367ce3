-- Leaderboard text: grouped fixed decimals, direction and Shanghai times.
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
SELECT rank, Symbol, format('{:,.2f}', round(CAST(LastPrice AS DECIMAL(38,12)), 2)) AS LastPrice, format('{:,.3f}', round(CAST(Ret AS DECIMAL(38,12)), 3)) AS Ret,
  CASE WHEN Ret >= 0 THEN 'positive' ELSE 'negative' END AS direction,
  format('{:,.2f}', round(CAST(VWAP AS DECIMAL(38,12)), 2)) AS VWAP, format('{:,.2f}', round(CAST(Open AS DECIMAL(38,12)), 2)) AS Open,
  format('{:,.2f}', round(CAST(High AS DECIMAL(38,12)), 2)) AS High, format('{:,.2f}', round(CAST(Low AS DECIMAL(38,12)), 2)) AS Low,
  format('{:,d}', Amt) AS Amt,
  strftime(CAST(OpenTime AS TIMESTAMP) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai', '%m/%d, %H:%M:%S') AS OpenTime,
  strftime(CAST(CloseTime AS TIMESTAMP) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai', '%m/%d, %H:%M:%S') AS CloseTime
FROM b
