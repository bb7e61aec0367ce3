-- The newest snapshot of every symbol with its name.
WITH l AS (
  SELECT * FROM book_snapshots
  QUALIFY row_number() OVER (PARTITION BY Symbol ORDER BY LongTimestamp DESC, seq DESC, HostName) = 1)
SELECT l.HostName, l.Date, l.DateTimeStr, l.LongTimestamp, l.Symbol, l.BidPrice1, l.BidPrice2, l.BidPrice3, l.BidPrice4, l.BidPrice5, l.AskPrice1, l.AskPrice2, l.AskPrice3, l.AskPrice4, l.AskPrice5, l.BidSize1, l.BidSize2, l.BidSize3, l.BidSize4, l.BidSize5, l.AskSize1, l.AskSize2, l.AskSize3, l.AskSize4, l.AskSize5, coalesce(n.Name, 'Unknown') AS Name
FROM l LEFT JOIN symbol_names n ON l.Symbol = n.Symbol
