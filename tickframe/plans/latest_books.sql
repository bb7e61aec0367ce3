-- Newest 100 book snapshots across all symbols.
SELECT CAST(row_number() OVER (ORDER BY DateTimeStr DESC, Symbol, HostName, seq) AS INTEGER) AS rank, HostName, Date, DateTimeStr, LongTimestamp, Symbol, BidPrice1, BidPrice2, BidPrice3, BidPrice4, BidPrice5, AskPrice1, AskPrice2, AskPrice3, AskPrice4, AskPrice5, BidSize1, BidSize2, BidSize3, BidSize4, BidSize5, AskSize1, AskSize2, AskSize3, AskSize4, AskSize5
FROM book_snapshots
QUALIFY rank <= 100
