-- The standing book of every futures symbol, from the newest word on each price.
WITH m AS (
  SELECT seq, stream, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
         THEN len(json_keys(data)) = len(list_distinct(json_keys(data))) ELSE false END AS is_object
  FROM feed_log),
o AS (SELECT * FROM m WHERE is_object AND stream = 'trades'),
d AS (
  SELECT seq, data, json_extract_string(data, '$.s') AS symbol, TRY_CAST(json_extract_string(data, '$.u') AS BIGINT) AS u
  FROM o WHERE json_extract_string(data, '$.e') = 'depthUpdate'),
listed AS (
  SELECT seq, symbol, u, 'bid' AS side, unnest(json_extract(data, '$.b[*]')) AS entry,
    generate_subscripts(json_extract(data, '$.b[*]'), 1) AS place FROM d
  UNION ALL
  SELECT seq, symbol, u, 'ask' AS side, unnest(json_extract(data, '$.a[*]')) AS entry,
    generate_subscripts(json_extract(data, '$.a[*]'), 1) AS place FROM d),
changes AS (
  SELECT *, TRY_CAST(json_extract_string(entry, '$[0]') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(entry, '$[1]') AS DOUBLE) AS quantity
  FROM listed),
standing AS (
  SELECT * FROM changes
  WHERE symbol IS NOT NULL AND u IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, side, price ORDER BY u DESC, seq DESC, place DESC) = 1)
SELECT symbol, side,
  CAST(row_number() OVER (PARTITION BY symbol, side ORDER BY CASE side WHEN 'bid' THEN -price ELSE price END)
       AS INTEGER) AS level,
  price, quantity, u AS update_id, seq
FROM standing WHERE quantity <> 0
