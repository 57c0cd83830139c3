WITH named AS (
  SELECT ticker,
    CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'na', '--') THEN NULL ELSE name END AS name
  FROM listings
)
SELECT name, list(DISTINCT ticker ORDER BY ticker) AS tickers, CAST(count(DISTINCT ticker) AS INT) AS n_tickers
FROM named WHERE name IS NOT NULL AND ticker IS NOT NULL
GROUP BY name HAVING count(DISTINCT ticker) >= 2
