-- Report 3 grouped within each sector and industry of the kept listings.
, industries AS (SELECT DISTINCT ticker, sector, industry FROM kept)
SELECT s.sector, s.industry, list(DISTINCT w.ticker ORDER BY w.ticker) AS tickers, w.years, w.pct_changes
FROM windows w JOIN industries s ON s.ticker = w.ticker
GROUP BY s.sector, s.industry, w.years, w.pct_changes
HAVING count(DISTINCT w.ticker) >= 2
