-- With the default parameters (from 2000, three years, two tickers).
SELECT list(DISTINCT ticker ORDER BY ticker) AS tickers, years, pct_changes
FROM windows GROUP BY years, pct_changes
HAVING count(DISTINCT ticker) >= 2
