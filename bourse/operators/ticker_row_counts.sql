SELECT ticker, count(*) AS rows, count(*) / (SELECT count(*) FROM stock_prices) AS share
FROM stock_prices GROUP BY ticker
