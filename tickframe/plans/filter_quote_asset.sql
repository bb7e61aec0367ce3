-- Ticker rows whose symbol ends with USDT exactly.
SELECT * FROM ticker_snapshots WHERE ends_with(symbol, 'USDT')
