-- Cleaned listings, bad tickers and the merged daily table, over the views
-- listings and stock_prices. Missing-value spellings are the list in schema.py.
WITH spelled AS (
  SELECT
    CASE WHEN ticker IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'na', '--') THEN NULL ELSE ticker END AS ticker,
    CASE WHEN exchange IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'na', '--') THEN NULL ELSE exchange END AS exchange,
    CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'na', '--') THEN NULL ELSE name END AS name,
    CASE WHEN sector IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'na', '--') THEN NULL ELSE sector END AS sector,
    CASE WHEN industry IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'na', '--') THEN NULL ELSE industry END AS industry
  FROM listings
), donor_sector AS (
  SELECT name, sector AS d_sector FROM (
    SELECT name, sector, row_number() OVER (PARTITION BY name ORDER BY ticker, sector) AS rn
    FROM spelled WHERE name IS NOT NULL AND sector IS NOT NULL) WHERE rn = 1
), donor_industry AS (
  SELECT name, industry AS d_industry FROM (
    SELECT name, industry, row_number() OVER (PARTITION BY name ORDER BY ticker, industry) AS rn
    FROM spelled WHERE name IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL) WHERE rn = 1
), filled AS (
  SELECT s.ticker, s.exchange, s.name,
         coalesce(s.sector, ds.d_sector) AS sector,
         coalesce(s.industry, di.d_industry) AS industry
  FROM spelled s
  LEFT JOIN donor_sector ds ON s.name = ds.name
  LEFT JOIN donor_industry di ON s.name = di.name
), kept AS (
  SELECT * FROM filled
  WHERE ticker IS NOT NULL AND exchange IS NOT NULL AND name IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL
), bad AS (
  SELECT DISTINCT ticker FROM filled
  WHERE ticker IS NOT NULL AND (exchange IS NULL OR name IS NULL OR sector IS NULL OR industry IS NULL)
), cleaned_prices AS (
  SELECT * FROM stock_prices p WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.ticker = p.ticker)
), merged AS (
  SELECT p.ticker, p.open, p.close, p.adj_close, p.low, p.high, p.volume, p.date,
         k.exchange, k.name, k.sector, k.industry
  FROM cleaned_prices p JOIN kept k ON p.ticker = k.ticker
)
