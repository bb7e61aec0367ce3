-- Accepted stock books flattened to the book table (UTC dates, storing host ingest-node-0-1-0).
WITH m AS (
  SELECT seq, stream, received_at, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object),
bk AS (
  SELECT seq, stream, received_at, data,
    json_extract_string(data, '$.data.code') AS Symbol,
    TRY_CAST(json_extract_string(data, '$.data.tick_time') AS BIGINT) AS LongTimestamp,
    TRY_CAST(json_extract_string(data, '$.data.bids[0].price') AS DOUBLE) AS BidPrice1,
    TRY_CAST(json_extract_string(data, '$.data.bids[1].price') AS DOUBLE) AS BidPrice2,
    TRY_CAST(json_extract_string(data, '$.data.bids[2].price') AS DOUBLE) AS BidPrice3,
    TRY_CAST(json_extract_string(data, '$.data.bids[3].price') AS DOUBLE) AS BidPrice4,
    TRY_CAST(json_extract_string(data, '$.data.bids[4].price') AS DOUBLE) AS BidPrice5,
    TRY_CAST(json_extract_string(data, '$.data.asks[0].price') AS DOUBLE) AS AskPrice1,
    TRY_CAST(json_extract_string(data, '$.data.asks[1].price') AS DOUBLE) AS AskPrice2,
    TRY_CAST(json_extract_string(data, '$.data.asks[2].price') AS DOUBLE) AS AskPrice3,
    TRY_CAST(json_extract_string(data, '$.data.asks[3].price') AS DOUBLE) AS AskPrice4,
    TRY_CAST(json_extract_string(data, '$.data.asks[4].price') AS DOUBLE) AS AskPrice5,
    TRY_CAST(json_extract_string(data, '$.data.bids[0].volume') AS DOUBLE) AS BidSize1,
    TRY_CAST(json_extract_string(data, '$.data.bids[1].volume') AS DOUBLE) AS BidSize2,
    TRY_CAST(json_extract_string(data, '$.data.bids[2].volume') AS DOUBLE) AS BidSize3,
    TRY_CAST(json_extract_string(data, '$.data.bids[3].volume') AS DOUBLE) AS BidSize4,
    TRY_CAST(json_extract_string(data, '$.data.bids[4].volume') AS DOUBLE) AS BidSize5,
    TRY_CAST(json_extract_string(data, '$.data.asks[0].volume') AS DOUBLE) AS AskSize1,
    TRY_CAST(json_extract_string(data, '$.data.asks[1].volume') AS DOUBLE) AS AskSize2,
    TRY_CAST(json_extract_string(data, '$.data.asks[2].volume') AS DOUBLE) AS AskSize3,
    TRY_CAST(json_extract_string(data, '$.data.asks[3].volume') AS DOUBLE) AS AskSize4,
    TRY_CAST(json_extract_string(data, '$.data.asks[4].volume') AS DOUBLE) AS AskSize5
  FROM o
  WHERE stream = 'cn_stock' AND json_type(data, '$.cmd_id') IN ('UBIGINT', 'BIGINT')
    AND TRY_CAST(json_extract_string(data, '$.cmd_id') AS BIGINT) NOT IN (20003, 22003)),
ok_books AS (SELECT * FROM bk WHERE Symbol IS NOT NULL AND LongTimestamp IS NOT NULL AND BidPrice1 IS NOT NULL AND BidPrice2 IS NOT NULL AND BidPrice3 IS NOT NULL AND BidPrice4 IS NOT NULL AND BidPrice5 IS NOT NULL AND AskPrice1 IS NOT NULL AND AskPrice2 IS NOT NULL AND AskPrice3 IS NOT NULL AND AskPrice4 IS NOT NULL AND AskPrice5 IS NOT NULL AND BidSize1 IS NOT NULL AND BidSize2 IS NOT NULL AND BidSize3 IS NOT NULL AND BidSize4 IS NOT NULL AND BidSize5 IS NOT NULL AND AskSize1 IS NOT NULL AND AskSize2 IS NOT NULL AND AskSize3 IS NOT NULL AND AskSize4 IS NOT NULL AND AskSize5 IS NOT NULL)
SELECT 'ingest-node-0-1-0' AS HostName,
  strftime(make_timestamp(LongTimestamp * 1000), '%Y-%m-%d') AS Date,
  strftime(make_timestamp(LongTimestamp * 1000), '%Y-%m-%d %H:%M:%S.%g') AS DateTimeStr,
  LongTimestamp, Symbol, BidPrice1, BidPrice2, BidPrice3, BidPrice4, BidPrice5, AskPrice1, AskPrice2, AskPrice3, AskPrice4, AskPrice5, BidSize1, BidSize2, BidSize3, BidSize4, BidSize5, AskSize1, AskSize2, AskSize3, AskSize4, AskSize5, seq
FROM ok_books
