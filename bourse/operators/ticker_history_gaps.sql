WITH years AS (SELECT DISTINCT ticker, CAST(year(date) AS INT) AS year FROM stock_prices),
spans AS (SELECT ticker, min(year) AS a, max(year) AS b FROM years GROUP BY ticker),
inside AS (SELECT ticker, CAST(unnest(range(a + 1, b)) AS INT) AS year FROM spans WHERE b - a >= 2)
SELECT i.ticker, i.year FROM inside i
WHERE NOT EXISTS (SELECT 1 FROM years y WHERE y.ticker = i.ticker AND y.year = i.year)
