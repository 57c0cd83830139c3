-- Each priced row with the close its date-ordered running frame ends on: the
-- row's own day, whose largest close is taken when the day is repeated.
SELECT ticker, open, close, adj_close, low, high, volume, date, loaded_at,
  max(close) OVER (PARTITION BY ticker, year(date) ORDER BY date
                   RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS running_last_close
FROM stock_prices WHERE close IS NOT NULL
