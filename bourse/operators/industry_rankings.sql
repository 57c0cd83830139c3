SELECT sector, industry, year, ticker, round(chg * 100) / 100 + 0.0 AS pct_change,
  total AS total_volume, CAST(change_rank AS INT) AS change_rank, CAST(volume_rank AS INT) AS volume_rank
FROM ranked
