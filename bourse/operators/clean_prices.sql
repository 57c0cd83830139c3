SELECT ticker, open, close, adj_close, low, high, volume, date, loaded_at FROM cleaned_prices
