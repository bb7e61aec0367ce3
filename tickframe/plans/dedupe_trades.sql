-- Each (symbol, agg_trade_id) once, from its copy with the smallest seq.
SELECT symbol, agg_trade_id, event_type, event_time, price, quantity, first_trade_id, last_trade_id,
       trade_time, is_buyer_maker, trade_date, seq
FROM agg_trades
QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY seq) = 1
