SELECT r.ticker, r.open, r.close, r.adj_close, r.low, r.high, r.volume, r.date, r.loaded_at,
  t.first_close AS year_first_close, t.last_close AS year_last_close, t.total_volume AS year_total_volume
FROM rows_with_close r JOIN ticker_years t ON t.ticker = r.ticker AND t.year = r.year
