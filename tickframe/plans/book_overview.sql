-- The book page: 20 newest snapshots with names and shard/replica labels.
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
SELECT * FROM v
