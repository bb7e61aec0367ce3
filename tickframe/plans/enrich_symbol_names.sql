-- Book rows with the stock name by exact symbol, else 'Unknown'.
SELECT b.*, coalesce(n.Name, 'Unknown') AS Name
FROM book_snapshots b LEFT JOIN symbol_names n ON b.Symbol = n.Symbol
