SELECT ticker, count(*) AS listing_rows
FROM listings l
WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stock_prices p WHERE p.ticker = l.ticker)
GROUP BY ticker
