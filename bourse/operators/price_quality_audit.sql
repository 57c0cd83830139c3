WITH flagged AS (
  SELECT p.*, NOT EXISTS (SELECT 1 FROM listings l WHERE l.ticker = p.ticker) AS unlisted_row FROM stock_prices p
), hits AS (
  SELECT 'null_open' AS rule, ticker FROM flagged WHERE open IS NULL
  UNION ALL SELECT 'null_close', ticker FROM flagged WHERE close IS NULL
  UNION ALL SELECT 'null_adj_close', ticker FROM flagged WHERE adj_close IS NULL
  UNION ALL SELECT 'null_volume', ticker FROM flagged WHERE volume IS NULL
  UNION ALL SELECT 'zero_close', ticker FROM flagged WHERE close = 0
  UNION ALL SELECT 'low_above_high', ticker FROM flagged WHERE low > high
  UNION ALL SELECT 'close_outside_range', ticker FROM flagged WHERE close IS NOT NULL AND (close < low OR close > high)
  UNION ALL SELECT 'zero_volume', ticker FROM flagged WHERE volume = 0
  UNION ALL SELECT 'unlisted', ticker FROM flagged WHERE unlisted_row
)
SELECT rule, ticker, count(*) AS rows FROM hits GROUP BY rule, ticker
