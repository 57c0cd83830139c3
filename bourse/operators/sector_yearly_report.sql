, sector_ticker_years AS (
  SELECT sector, ticker, year, any_value(fc) AS fc, any_value(lc) AS lc, any_value(chg) AS chg, sum(total) AS total
  FROM ticker_years GROUP BY sector, ticker, year
), sector_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY sector, year ORDER BY chg DESC NULLS LAST, ticker) AS change_rank,
    row_number() OVER (PARTITION BY sector, year ORDER BY total DESC, ticker) AS volume_rank
  FROM sector_ticker_years
), sector_years AS (
  SELECT sector, year, sum(fc) AS sf, sum(lc) AS sl FROM sector_ticker_years GROUP BY sector, year
)
SELECT s.sector, s.year,
  CASE WHEN s.sf = 0 THEN NULL ELSE round(((s.sl - s.sf) / s.sf) * 100 * 100) / 100 + 0.0 END AS sector_pct_change,
  g.ticker AS top_gainer, round(g.chg * 100) / 100 + 0.0 AS top_gainer_pct,
  v.ticker AS top_volume_ticker, CAST(v.total AS BIGINT) AS top_volume
FROM sector_years s
JOIN sector_ranked g ON g.sector = s.sector AND g.year = s.year AND g.change_rank = 1
JOIN sector_ranked v ON v.sector = s.sector AND v.year = s.year AND v.volume_rank = 1
