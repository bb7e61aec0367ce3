-- Books of subscribed stock symbols, levels below each subscription's depth nulled.
SELECT b.HostName, b.Date, b.DateTimeStr, b.LongTimestamp, b.Symbol,
  CASE WHEN w.depth_level IS NULL OR w.depth_level >= 1 THEN b.BidPrice1 END AS BidPrice1, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 2 THEN b.BidPrice2 END AS BidPrice2, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 3 THEN b.BidPrice3 END AS BidPrice3, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 4 THEN b.BidPrice4 END AS BidPrice4, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 5 THEN b.BidPrice5 END AS BidPrice5, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 1 THEN b.AskPrice1 END AS AskPrice1, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 2 THEN b.AskPrice2 END AS AskPrice2, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 3 THEN b.AskPrice3 END AS AskPrice3, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 4 THEN b.AskPrice4 END AS AskPrice4, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 5 THEN b.AskPrice5 END AS AskPrice5, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 1 THEN b.BidSize1 END AS BidSize1, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 2 THEN b.BidSize2 END AS BidSize2, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 3 THEN b.BidSize3 END AS BidSize3, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 4 THEN b.BidSize4 END AS BidSize4, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 5 THEN b.BidSize5 END AS BidSize5, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 1 THEN b.AskSize1 END AS AskSize1, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 2 THEN b.AskSize2 END AS AskSize2, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 3 THEN b.AskSize3 END AS AskSize3, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 4 THEN b.AskSize4 END AS AskSize4, CASE WHEN w.depth_level IS NULL OR w.depth_level >= 5 THEN b.AskSize5 END AS AskSize5,
  b.seq
FROM book_snapshots b JOIN watchlist w ON b.Symbol = w.symbol AND w.feed = 'cn_stock'
