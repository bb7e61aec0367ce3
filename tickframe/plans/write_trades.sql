-- The trade table read back after the write: every row unchanged.
SELECT * FROM agg_trades
