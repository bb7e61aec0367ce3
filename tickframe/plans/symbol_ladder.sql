-- Ladder of the newest snapshot of the symbol whose snapshot is newest overall.
WITH n AS (
  SELECT * FROM book_snapshots
  WHERE Symbol = (SELECT Symbol FROM book_snapshots ORDER BY LongTimestamp DESC, seq DESC, HostName LIMIT 1)
  ORDER BY LongTimestamp DESC, seq DESC, HostName LIMIT 1)
SELECT CAST(position AS INTEGER) AS position, side, CAST(level AS INTEGER) AS level, price, size, LongTimestamp
FROM (
SELECT LongTimestamp, 'ask' AS side, 5 AS level, 1 AS position, AskPrice5 AS price, AskSize5 AS size FROM n WHERE AskPrice5 > 0
UNION ALL
SELECT LongTimestamp, 'ask' AS side, 4 AS level, 2 AS position, AskPrice4 AS price, AskSize4 AS size FROM n WHERE AskPrice4 > 0
UNION ALL
SELECT LongTimestamp, 'ask' AS side, 3 AS level, 3 AS position, AskPrice3 AS price, AskSize3 AS size FROM n WHERE AskPrice3 > 0
UNION ALL
SELECT LongTimestamp, 'ask' AS side, 2 AS level, 4 AS position, AskPrice2 AS price, AskSize2 AS size FROM n WHERE AskPrice2 > 0
UNION ALL
SELECT LongTimestamp, 'ask' AS side, 1 AS level, 5 AS position, AskPrice1 AS price, AskSize1 AS size FROM n WHERE AskPrice1 > 0
UNION ALL
SELECT LongTimestamp, 'bid' AS side, 1 AS level, 6 AS position, BidPrice1 AS price, BidSize1 AS size FROM n WHERE BidPrice1 > 0
UNION ALL
SELECT LongTimestamp, 'bid' AS side, 2 AS level, 7 AS position, BidPrice2 AS price, BidSize2 AS size FROM n WHERE BidPrice2 > 0
UNION ALL
SELECT LongTimestamp, 'bid' AS side, 3 AS level, 8 AS position, BidPrice3 AS price, BidSize3 AS size FROM n WHERE BidPrice3 > 0
UNION ALL
SELECT LongTimestamp, 'bid' AS side, 4 AS level, 9 AS position, BidPrice4 AS price, BidSize4 AS size FROM n WHERE BidPrice4 > 0
UNION ALL
SELECT LongTimestamp, 'bid' AS side, 5 AS level, 10 AS position, BidPrice5 AS price, BidSize5 AS size FROM n WHERE BidPrice5 > 0
)
