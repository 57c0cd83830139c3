-- Report 3 grouped within each sector of the kept listings.
, sectors AS (SELECT DISTINCT ticker, sector FROM kept)
SELECT s.sector, list(DISTINCT w.ticker ORDER BY w.ticker) AS tickers, w.years, w.pct_changes
FROM windows w JOIN sectors s ON s.ticker = w.ticker
GROUP BY s.sector, w.years, w.pct_changes
HAVING count(DISTINCT w.ticker) >= 2
