SELECT ticker, CAST(year(date) AS INT) AS year, list(close ORDER BY date, close) AS closes
FROM stock_prices WHERE close IS NOT NULL GROUP BY ticker, year(date)
