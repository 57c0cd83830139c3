, industry_years AS (
  SELECT sector, industry, year, sum(fc) AS sf, sum(lc) AS sl,
    sum(fc * n) AS wf, sum(lc * n) AS wl
  FROM ticker_years GROUP BY sector, industry, year
)
SELECT i.sector, i.year, i.industry,
  CASE WHEN i.sf = 0 THEN NULL ELSE round(((i.sl - i.sf) / i.sf) * 100 * 100) / 100 + 0.0 END AS industry_pct_change,
  g.ticker AS top_gainer,
  round(g.chg * 100) / 100 + 0.0 AS top_gainer_pct,
  v.ticker AS top_volume_ticker,
  v.total AS top_volume
FROM industry_years i
JOIN ranked g ON g.sector = i.sector AND g.industry = i.industry AND g.year = i.year AND g.change_rank = 1
JOIN ranked v ON v.sector = i.sector AND v.industry = i.industry AND v.year = i.year AND v.volume_rank = 1
