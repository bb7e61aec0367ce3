-- Per host and table: readable size, bytes, rows and modification range of active parts.
WITH a AS (
  SELECT host_name, "table", sum(bytes_on_disk) AS size_bytes, sum(rows) AS total_rows,
         min(modification_time) AS min_mod_time, max(modification_time) AS max_mod_time
  FROM storage_catalog WHERE database = 'futures_store' AND active
  GROUP BY host_name, "table")
SELECT host_name, "table", (
    WITH u(k, unit) AS (VALUES (0, 'B'), (1, 'KiB'), (2, 'MiB'), (3, 'GiB'), (4, 'TiB'))
    SELECT CAST(c // 100 AS VARCHAR) || '.' || lpad(CAST(c % 100 AS VARCHAR), 2, '0') || ' ' || unit
    FROM (SELECT unit, (CAST(size_bytes AS HUGEINT) * 200 + CAST(pow(1024, k) AS HUGEINT))
                       // (2 * CAST(pow(1024, k) AS HUGEINT)) AS c
          FROM u WHERE k = (SELECT max(k) FROM u WHERE k = 0 OR size_bytes >= pow(1024, k)))) AS size,
       CAST(size_bytes AS BIGINT) AS size_bytes, CAST(total_rows AS BIGINT) AS total_rows, min_mod_time, max_mod_time
FROM a
