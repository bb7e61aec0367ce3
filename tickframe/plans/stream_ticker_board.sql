-- The streamed board holds the newest row of every symbol.
SELECT * FROM ticker_snapshots
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY captured_at DESC) = 1
