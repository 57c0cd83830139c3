-- Per sector, industry, ticker and year over the merged table.
, rows_with_close AS (
  SELECT sector, industry, ticker, CAST(year(date) AS INT) AS year, date, close, volume,
    first_value(close) OVER w AS fc,
    last_value(close) OVER w AS lc
  FROM merged WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY sector, industry, ticker, year(date) ORDER BY date, close
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), ticker_years AS (
  SELECT sector, industry, ticker, year, any_value(fc) AS fc, any_value(lc) AS lc,
    CASE WHEN any_value(fc) = 0 THEN NULL ELSE ((any_value(lc) - any_value(fc)) / any_value(fc)) * 100 END AS chg,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS total,
    count(*) AS n
  FROM rows_with_close GROUP BY sector, industry, ticker, year
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY sector, industry, year ORDER BY chg DESC NULLS LAST, ticker) AS change_rank,
    row_number() OVER (PARTITION BY sector, industry, year ORDER BY total DESC, ticker) AS volume_rank
  FROM ticker_years
)
