-- Book page cells: Shanghai time text and price|size per level.
WITH o AS (
  SELECT CAST(row_number() OVER (ORDER BY b.DateTimeStr DESC, b.Symbol, b.HostName, b.seq) AS INTEGER) AS rank, b.*, coalesce(n.Name, 'Unknown') AS Name
  FROM book_snapshots b LEFT JOIN symbol_names n ON b.Symbol = n.Symbol
  QUALIFY rank <= 20),
v AS (
  SELECT rank, CASE WHEN len(string_split(HostName, '-')) >= 3
       AND TRY_CAST(string_split(HostName, '-')[-3] AS BIGINT) IS NOT NULL
       AND TRY_CAST(string_split(HostName, '-')[-2] AS BIGINT) IS NOT NULL
     THEN 'shard' || CASE WHEN TRY_CAST(string_split(HostName, '-')[-3] AS BIGINT) = 1 THEN '2' ELSE '1' END
          || ', replica' || CASE WHEN TRY_CAST(string_split(HostName, '-')[-2] AS BIGINT) = 1 THEN '2' ELSE '1' END
     ELSE HostName END AS HostName,
    Date, DateTimeStr, LongTimestamp, Symbol, Name, BidPrice1, BidPrice2, BidPrice3, BidPrice4, BidPrice5, AskPrice1, AskPrice2, AskPrice3, AskPrice4, AskPrice5, BidSize1, BidSize2, BidSize3, BidSize4, BidSize5, AskSize1, AskSize2, AskSize3, AskSize4, AskSize5
  FROM o)
SELECT rank, Symbol, Name, HostName,
  coalesce(strftime(make_timestamp(LongTimestamp * 1000) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai',
                    '%m/%d/%Y, %H:%M:%S.%g'), 'N/A') AS time,
  CASE WHEN BidPrice1 IS NULL OR BidSize1 IS NULL OR isnan(BidPrice1) OR isnan(BidSize1) THEN '-' ELSE regexp_replace(CAST(BidPrice1 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(BidSize1 AS VARCHAR), '\.0$', '') END AS bid1,
  CASE WHEN BidPrice2 IS NULL OR BidSize2 IS NULL OR isnan(BidPrice2) OR isnan(BidSize2) THEN '-' ELSE regexp_replace(CAST(BidPrice2 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(BidSize2 AS VARCHAR), '\.0$', '') END AS bid2,
  CASE WHEN BidPrice3 IS NULL OR BidSize3 IS NULL OR isnan(BidPrice3) OR isnan(BidSize3) THEN '-' ELSE regexp_replace(CAST(BidPrice3 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(BidSize3 AS VARCHAR), '\.0$', '') END AS bid3,
  CASE WHEN BidPrice4 IS NULL OR BidSize4 IS NULL OR isnan(BidPrice4) OR isnan(BidSize4) THEN '-' ELSE regexp_replace(CAST(BidPrice4 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(BidSize4 AS VARCHAR), '\.0$', '') END AS bid4,
  CASE WHEN BidPrice5 IS NULL OR BidSize5 IS NULL OR isnan(BidPrice5) OR isnan(BidSize5) THEN '-' ELSE regexp_replace(CAST(BidPrice5 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(BidSize5 AS VARCHAR), '\.0$', '') END AS bid5,
  CASE WHEN AskPrice1 IS NULL OR AskSize1 IS NULL OR isnan(AskPrice1) OR isnan(AskSize1) THEN '-' ELSE regexp_replace(CAST(AskPrice1 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(AskSize1 AS VARCHAR), '\.0$', '') END AS ask1,
  CASE WHEN AskPrice2 IS NULL OR AskSize2 IS NULL OR isnan(AskPrice2) OR isnan(AskSize2) THEN '-' ELSE regexp_replace(CAST(AskPrice2 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(AskSize2 AS VARCHAR), '\.0$', '') END AS ask2,
  CASE WHEN AskPrice3 IS NULL OR AskSize3 IS NULL OR isnan(AskPrice3) OR isnan(AskSize3) THEN '-' ELSE regexp_replace(CAST(AskPrice3 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(AskSize3 AS VARCHAR), '\.0$', '') END AS ask3,
  CASE WHEN AskPrice4 IS NULL OR AskSize4 IS NULL OR isnan(AskPrice4) OR isnan(AskSize4) THEN '-' ELSE regexp_replace(CAST(AskPrice4 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(AskSize4 AS VARCHAR), '\.0$', '') END AS ask4,
  CASE WHEN AskPrice5 IS NULL OR AskSize5 IS NULL OR isnan(AskPrice5) OR isnan(AskSize5) THEN '-' ELSE regexp_replace(CAST(AskPrice5 AS VARCHAR), '\.0$', '') || '|' || regexp_replace(CAST(AskSize5 AS VARCHAR), '\.0$', '') END AS ask5
FROM v
