-- Newest 100 trades of one symbol by trade time.
SELECT CAST(row_number() OVER (ORDER BY trade_time DESC, agg_trade_id DESC, seq DESC) AS INTEGER) AS rank, event_type, event_time, symbol, agg_trade_id, price, quantity, first_trade_id, last_trade_id, trade_time, is_buyer_maker
FROM agg_trades
WHERE symbol = upper('axousdt')
QUALIFY rank <= 100
