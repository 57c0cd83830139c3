, present AS (
  SELECT ticker, year AS start_year,
    [year, lead(year, 1) OVER w, lead(year, 2) OVER w] AS years,
    [change, lead(change, 1) OVER w, lead(change, 2) OVER w] AS pct_changes,
    lead(year, 2) OVER w AS third_year
  FROM changes WINDOW w AS (PARTITION BY ticker ORDER BY year)
), present_windows AS (
  SELECT * FROM present
  WHERE third_year IS NOT NULL AND pct_changes[1] IS NOT NULL AND pct_changes[2] IS NOT NULL AND pct_changes[3] IS NOT NULL
), latest AS (
  SELECT ticker, pct_changes, years FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, pct_changes ORDER BY start_year DESC) AS rn FROM present_windows)
  WHERE rn = 1
)
SELECT list(ticker ORDER BY ticker) AS tickers, arg_min(years, ticker) AS years, pct_changes
FROM latest GROUP BY pct_changes HAVING count(*) >= 2
