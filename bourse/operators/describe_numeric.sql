WITH cells AS (
  SELECT 'open' AS column_name, open AS value FROM stock_prices
  UNION ALL SELECT 'close', close FROM stock_prices
  UNION ALL SELECT 'adj_close', adj_close FROM stock_prices
  UNION ALL SELECT 'low', low FROM stock_prices
  UNION ALL SELECT 'high', high FROM stock_prices
  UNION ALL SELECT 'volume', CAST(volume AS DOUBLE) FROM stock_prices
)
SELECT column_name, count(value) AS n, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
  min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM cells WHERE value IS NOT NULL GROUP BY column_name
