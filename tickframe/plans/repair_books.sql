-- One row per landed snapshot, of the least server, with Date and DateTimeStr in UTC.
SELECT * REPLACE (
  strftime(make_timestamp(LongTimestamp * 1000), '%Y-%m-%d') AS "Date",
  strftime(make_timestamp(LongTimestamp * 1000), '%Y-%m-%d %H:%M:%S.%g') AS DateTimeStr)
FROM book_snapshots
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY HostName NULLS LAST) = 1
