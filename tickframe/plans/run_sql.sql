-- The caller SQL of the run_sql job in DuckDB's dialect.
SELECT trade_date, count(*) AS trades, sum(price * quantity) AS turnover,
       (SELECT count(*) FROM book_snapshots) AS books
FROM agg_trades
WHERE symbol = upper('axousdt')
GROUP BY trade_date
