, periods AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS n,
      lag(struct_pack(e := exchange, n := name, s := sector, i := industry)) OVER w AS before
    FROM records WINDOW w AS (PARTITION BY ticker ORDER BY effective_from))
  WHERE n = 1 OR struct_pack(e := exchange, n := name, s := sector, i := industry) IS DISTINCT FROM before
)
SELECT ticker, effective_from AS valid_from,
  CAST(lead(effective_from) OVER (PARTITION BY ticker ORDER BY effective_from) - 1 AS DATE) AS valid_to,
  exchange, name, sector, industry
FROM periods
