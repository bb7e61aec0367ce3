-- Columns of the three market tables with Spark type names, in table order.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS col_name,
  CASE data_type
    WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
    ELSE lower(data_type) END AS data_type,
  false AS is_partition
FROM information_schema.columns
WHERE table_name IN ('agg_trades', 'book_snapshots', 'feed_log')
