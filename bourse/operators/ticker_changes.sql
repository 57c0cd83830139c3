-- Rounded yearly change per ticker from 2000 over the merged table.
, rows_from_2000 AS (
  SELECT ticker, CAST(year(date) AS INT) AS year, date, close,
    first_value(close) OVER w AS fc,
    last_value(close) OVER w AS lc
  FROM merged WHERE close IS NOT NULL AND date >= DATE '2000-01-01'
  WINDOW w AS (PARTITION BY ticker, year(date) ORDER BY date, close
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), changes AS (
  SELECT ticker, year,
    CASE WHEN any_value(fc) = 0 THEN NULL
         ELSE round(((any_value(lc) - any_value(fc)) / any_value(fc)) * 100 * 100) / 100 + 0.0 END AS change
  FROM rows_from_2000 GROUP BY ticker, year
), windows AS (
  SELECT a.ticker, a.year AS start_year,
    [a.year, b.year, c.year] AS years, [a.change, b.change, c.change] AS pct_changes
  FROM changes a
  JOIN changes b ON b.ticker = a.ticker AND b.year = a.year + 1
  JOIN changes c ON c.ticker = a.ticker AND c.year = a.year + 2
  WHERE a.change IS NOT NULL AND b.change IS NOT NULL AND c.change IS NOT NULL
)
