-- Price rows with the lower median close of their ticker and year, and the reason to set them aside.
WITH medians AS (
  SELECT ticker, year(date) AS year, quantile_disc(close, 0.5) AS median_close
  FROM stock_prices WHERE close > 0 GROUP BY ALL
), judged AS (
  SELECT p.*, m.median_close,
    CASE WHEN close <= 0 THEN 'nonpositive_close'
         WHEN close > 10 * median_close OR 10 * close < median_close THEN 'outlier_close'
         WHEN low > high THEN 'low_above_high' END AS reason
  FROM stock_prices p LEFT JOIN medians m ON m.ticker = p.ticker AND m.year = year(p.date)
)
