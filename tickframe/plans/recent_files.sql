-- The five most recently modified parts of futures_store.
WITH r AS (
  SELECT CAST(row_number() OVER (ORDER BY modification_time DESC, host_name, "table", name) AS INTEGER) AS rank, *
  FROM storage_catalog WHERE database = 'futures_store'
  QUALIFY rank <= 5)
SELECT rank, host_name, "table", name, partition_id, (
    WITH u(k, unit) AS (VALUES (0, 'B'), (1, 'KiB'), (2, 'MiB'), (3, 'GiB'), (4, 'TiB'))
    SELECT CAST(c // 100 AS VARCHAR) || '.' || lpad(CAST(c % 100 AS VARCHAR), 2, '0') || ' ' || unit
    FROM (SELECT unit, (CAST(bytes_on_disk AS HUGEINT) * 200 + CAST(pow(1024, k) AS HUGEINT))
                       // (2 * CAST(pow(1024, k) AS HUGEINT)) AS c
          FROM u WHERE k = (SELECT max(k) FROM u WHERE k = 0 OR bytes_on_disk >= pow(1024, k)))) AS part_size, rows, modification_time
FROM r
