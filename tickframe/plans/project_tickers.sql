-- Every ticker row in the ten leaderboard columns.
SELECT captured_at, symbol AS Symbol,
    TRY_CAST(lastPrice AS DOUBLE) AS LastPrice, TRY_CAST(priceChangePercent AS DOUBLE) AS Ret,
    TRY_CAST(weightedAvgPrice AS DOUBLE) AS VWAP, TRY_CAST(openPrice AS DOUBLE) AS Open,
    TRY_CAST(highPrice AS DOUBLE) AS High, TRY_CAST(lowPrice AS DOUBLE) AS Low,
    TRY_CAST(trunc(TRY_CAST(quoteVolume AS DOUBLE)) AS BIGINT) AS Amt,
    strftime(make_timestamp(openTime * 1000), '%Y-%m-%d %H:%M:%S') AS OpenTime,
    strftime(make_timestamp(closeTime * 1000), '%Y-%m-%d %H:%M:%S') AS CloseTime
  FROM ticker_snapshots
