SELECT ticker, count(*) AS price_rows, min(date) AS first_date, max(date) AS last_date
FROM stock_prices p
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.ticker = p.ticker)
GROUP BY ticker
