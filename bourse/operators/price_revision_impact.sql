WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at, close NULLS FIRST, volume NULLS FIRST) AS rn
    FROM stock_prices) WHERE rn = 1
), lasts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, close DESC NULLS LAST,
      volume DESC NULLS LAST, open DESC NULLS LAST, adj_close DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST) AS rn
    FROM stock_prices) WHERE rn = 1
), first_changes AS (
  SELECT ticker, CAST(year(date) AS INT) AS year,
    CASE WHEN arg_min(close, date) = 0 THEN NULL
         ELSE round(((arg_max(close, date) - arg_min(close, date)) / arg_min(close, date)) * 100 * 100) / 100 + 0.0 END AS c
  FROM firsts WHERE close IS NOT NULL GROUP BY ticker, year(date)
), last_changes AS (
  SELECT ticker, CAST(year(date) AS INT) AS year,
    CASE WHEN arg_min(close, date) = 0 THEN NULL
         ELSE round(((arg_max(close, date) - arg_min(close, date)) / arg_min(close, date)) * 100 * 100) / 100 + 0.0 END AS c
  FROM lasts WHERE close IS NOT NULL GROUP BY ticker, year(date)
), versions AS (
  SELECT ticker, date FROM (
    SELECT DISTINCT ticker, date, open, close, adj_close, low, high, volume FROM stock_prices)
  GROUP BY ticker, date HAVING count(*) >= 2
), revised AS (
  SELECT ticker, CAST(year(date) AS INT) AS year, count(*) AS n FROM versions GROUP BY ticker, year(date)
)
SELECT f.ticker, f.year, f.c AS first_delivery_pct_change, l.c AS latest_pct_change,
  round((l.c - f.c) * 100) / 100 + 0.0 AS revision_effect,
  coalesce(r.n, 0) AS revised_bars
FROM first_changes f
JOIN last_changes l ON l.ticker = f.ticker AND l.year = f.year
LEFT JOIN revised r ON r.ticker = f.ticker AND r.year = f.year
