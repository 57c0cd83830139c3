-- One record per ticker and effective_from, missing-value spellings (the list in schema.py) read as NULL.
WITH spellings AS (
  SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'na', '--']) AS s
), read_records AS (
  SELECT ticker, effective_from, loaded_at,
    CASE WHEN exchange NOT IN (SELECT s FROM spellings) THEN exchange END AS exchange,
    CASE WHEN name NOT IN (SELECT s FROM spellings) THEN name END AS name,
    CASE WHEN sector NOT IN (SELECT s FROM spellings) THEN sector END AS sector,
    CASE WHEN industry NOT IN (SELECT s FROM spellings) THEN industry END AS industry
  FROM listing_changes
), records AS (
  SELECT * EXCLUDE (loaded_at) FROM read_records
  QUALIFY row_number() OVER (PARTITION BY ticker, effective_from ORDER BY loaded_at DESC, name DESC NULLS LAST,
    exchange DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST) = 1
)
