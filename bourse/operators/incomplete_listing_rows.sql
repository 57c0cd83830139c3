SELECT s.ticker, s.exchange, s.name, s.sector, s.industry,
  (s.ticker IS NOT NULL AND s.exchange IS NOT NULL AND s.name IS NOT NULL
   AND coalesce(s.sector, ds.d_sector) IS NOT NULL AND coalesce(s.industry, di.d_industry) IS NOT NULL) AS completed
FROM spelled s
LEFT JOIN donor_sector ds ON s.name = ds.name
LEFT JOIN donor_industry di ON s.name = di.name
WHERE s.ticker IS NULL OR s.exchange IS NULL OR s.name IS NULL OR s.sector IS NULL OR s.industry IS NULL
