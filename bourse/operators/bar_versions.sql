-- Distinct versions of each (ticker, date) bar, NULL equal to NULL.
WITH versions AS (
  SELECT ticker, date, count(*) AS n_versions FROM (
    SELECT DISTINCT ticker, date, open, close, adj_close, low, high, volume FROM stock_prices)
  GROUP BY ticker, date
), ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at, close NULLS FIRST) AS first_rn,
    row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                       open DESC NULLS LAST, adj_close DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST) AS last_rn,
    count(*) OVER (PARTITION BY ticker, date) AS deliveries,
    min(loaded_at) OVER (PARTITION BY ticker, date) AS first_loaded_at
  FROM stock_prices
)
