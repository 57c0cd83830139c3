SELECT ticker, open, close, adj_close, low, high, volume, date, loaded_at FROM stock_prices
ORDER BY ticker NULLS FIRST, date NULLS FIRST, loaded_at NULLS FIRST, open NULLS FIRST, close NULLS FIRST,
  adj_close NULLS FIRST, low NULLS FIRST, high NULLS FIRST, volume NULLS FIRST
LIMIT 5
