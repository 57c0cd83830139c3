SELECT p.ticker, p.open, p.close, p.adj_close, p.low, p.high, p.volume, p.date,
  r.effective_from, r.exchange, r.name, r.sector, r.industry
FROM stock_prices p ASOF JOIN records r ON p.ticker = r.ticker AND p.date >= r.effective_from
