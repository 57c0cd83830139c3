SELECT ticker, open, close, adj_close, low, high, volume, date, loaded_at, count(*) AS copies
FROM stock_prices
GROUP BY ticker, open, close, adj_close, low, high, volume, date, loaded_at
HAVING count(*) >= 2
