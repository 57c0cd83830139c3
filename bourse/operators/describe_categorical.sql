, cells AS (
  SELECT 'ticker' AS column_name, ticker AS value FROM spelled
  UNION ALL SELECT 'exchange', exchange FROM spelled
  UNION ALL SELECT 'name', name FROM spelled
  UNION ALL SELECT 'sector', sector FROM spelled
  UNION ALL SELECT 'industry', industry FROM spelled
), freq AS (
  SELECT column_name, value, count(*) AS freq FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, value) AS rn FROM freq
)
SELECT column_name, CAST(sum(freq) AS BIGINT) AS n, count(*) AS distinct_values,
  any_value(value) FILTER (WHERE rn = 1) AS top, any_value(freq) FILTER (WHERE rn = 1) AS freq
FROM ranked GROUP BY column_name
