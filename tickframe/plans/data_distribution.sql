-- Rows per storing server with the least and greatest Date text.
SELECT HostName AS server, count(*) AS row_count, min(Date) AS min_date, max(Date) AS max_date
FROM book_snapshots GROUP BY HostName ORDER BY server
