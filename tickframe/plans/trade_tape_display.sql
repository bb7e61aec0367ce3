-- Trade tape text of the newest 100 trades of one symbol.
WITH l AS (
  SELECT CAST(row_number() OVER (ORDER BY trade_time DESC, agg_trade_id DESC, seq DESC) AS INTEGER) AS rank, event_type, event_time, symbol, agg_trade_id, price, quantity, first_trade_id, last_trade_id, trade_time, is_buyer_maker
  FROM agg_trades WHERE symbol = upper('axousdt')
  QUALIFY rank <= 100)
SELECT rank, event_type,
  strftime(event_time AT TIME ZONE 'Asia/Shanghai', '%m/%d, %H:%M:%S (UTC+8)') AS event_time,
  symbol, agg_trade_id, printf('%.2f', round(CAST(price AS DECIMAL(38,12)), 2)) AS price,
  regexp_replace(CAST(quantity AS VARCHAR), '\.0$', '') AS quantity,
  first_trade_id, last_trade_id,
  strftime(trade_time AT TIME ZONE 'Asia/Shanghai', '%m/%d, %H:%M:%S (UTC+8)') AS trade_time,
  is_buyer_maker, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS aggressor
FROM l
