-- Stored trades of one symbol; the argument is upper-cased.
SELECT * FROM agg_trades WHERE symbol = upper('axousdt')
