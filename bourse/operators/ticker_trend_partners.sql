, trends AS (
  SELECT list(DISTINCT ticker ORDER BY ticker) AS tickers, years, pct_changes
  FROM windows GROUP BY years, pct_changes HAVING count(DISTINCT ticker) >= 2
), members AS (
  SELECT unnest(tickers) AS ticker, years, pct_changes FROM trends
)
SELECT a.ticker, b.ticker AS partner, count(*) AS shared_trends,
  CAST(min(a.years[1]) AS INT) AS first_year, CAST(max(a.years[3]) AS INT) AS last_year
FROM members a JOIN members b ON a.years = b.years AND a.pct_changes = b.pct_changes AND a.ticker <> b.ticker
GROUP BY a.ticker, b.ticker
