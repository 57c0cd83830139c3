SELECT sector, industry, year, round(max(chg) * 100) / 100 + 0.0 AS max_pct_change, max(total) AS max_volume
FROM ticker_years GROUP BY sector, industry, year
