SELECT l.ticker, l.date, l.open, l.close, l.adj_close, l.low, l.high, l.volume, l.loaded_at,
  l.first_loaded_at, l.deliveries, v.n_versions AS versions
FROM ordered l JOIN versions v ON v.ticker = l.ticker AND v.date = l.date
WHERE l.last_rn = 1
