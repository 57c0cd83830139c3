-- Per ticker and year over the raw feed.
WITH rows_with_close AS (
  SELECT *, CAST(year(date) AS INT) AS year,
    first_value(close) OVER w AS fc,
    last_value(close) OVER w AS lc
  FROM stock_prices WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY ticker, year(date) ORDER BY date, close
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), ticker_years AS (
  SELECT ticker, year, min(date) AS first_date, max(date) AS last_date, any_value(fc) AS first_close,
    any_value(lc) AS last_close, min(low) AS min_low, max(high) AS max_high,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume, count(*) AS n_rows
  FROM rows_with_close GROUP BY ticker, year
)
