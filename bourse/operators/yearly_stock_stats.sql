-- Report 1 over the merged table: first and last close by date (a repeated
-- date taking its smallest, respectively largest, close).
, rows_with_close AS (
  SELECT ticker, name, CAST(year(date) AS INT) AS year, date, close, low, high, volume,
    first_value(close) OVER w AS fc,
    last_value(close) OVER w AS lc
  FROM merged WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY ticker, name, year(date) ORDER BY date, close
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT ticker, name, year,
  CASE WHEN any_value(fc) = 0 THEN NULL
       ELSE round(((any_value(lc) - any_value(fc)) / any_value(fc)) * 100 * 100) / 100 + 0.0 END AS pct_change,
  round(min(low) * 100) / 100 + 0.0 AS min_price,
  round(max(high) * 100) / 100 + 0.0 AS max_price,
  round(avg(volume) * 100) / 100 + 0.0 AS avg_volume
FROM rows_with_close
GROUP BY ticker, name, year
