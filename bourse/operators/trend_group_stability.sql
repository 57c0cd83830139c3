, groups AS (
  SELECT list(DISTINCT ticker ORDER BY ticker) AS tickers, years, pct_changes
  FROM windows GROUP BY years, pct_changes HAVING count(DISTINCT ticker) >= 2
), starts AS (
  SELECT tickers, years[1] AS start_year FROM groups
)
SELECT CAST(a.start_year AS INT) AS start_year, count(*) AS groups,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM starts b WHERE b.tickers = a.tickers AND b.start_year = a.start_year + 1)) AS persisting,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM starts b WHERE b.tickers = a.tickers AND b.start_year = a.start_year + 1)) / count(*) AS persisting_share
FROM starts a GROUP BY a.start_year
