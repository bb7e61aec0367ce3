-- Per stock and Date: snapshot count, level-1 spread range and mean, mid-price open and close.
WITH r AS (
  SELECT Symbol, Date, LongTimestamp, seq, HostName,
    CASE WHEN BidPrice1 > 0 AND AskPrice1 > 0 THEN AskPrice1 - BidPrice1 END AS spread,
    CASE WHEN BidPrice1 > 0 AND AskPrice1 > 0 THEN (AskPrice1 + BidPrice1) / 2 END AS mid
  FROM book_snapshots)
SELECT Symbol, Date, count(*) AS snapshots, count(spread) AS two_sided,
  min(spread) AS min_spread, avg(spread) AS mean_spread, max(spread) AS max_spread,
  first(mid ORDER BY LongTimestamp, seq, HostName) FILTER (WHERE mid IS NOT NULL) AS open_mid,
  last(mid ORDER BY LongTimestamp, seq, HostName) FILTER (WHERE mid IS NOT NULL) AS close_mid
FROM r GROUP BY Symbol, Date
