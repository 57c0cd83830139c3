, totals AS (SELECT count(*) AS n FROM listings), feed AS (SELECT count(*) AS n FROM stock_prices)
SELECT 'listings' AS table_name, 'ticker' AS column_name, count(*) FILTER (WHERE ticker IS NULL) AS nulls, (SELECT n FROM totals) AS rows FROM spelled
UNION ALL SELECT 'listings', 'exchange', count(*) FILTER (WHERE exchange IS NULL), (SELECT n FROM totals) FROM spelled
UNION ALL SELECT 'listings', 'name', count(*) FILTER (WHERE name IS NULL), (SELECT n FROM totals) FROM spelled
UNION ALL SELECT 'listings', 'sector', count(*) FILTER (WHERE sector IS NULL), (SELECT n FROM totals) FROM spelled
UNION ALL SELECT 'listings', 'industry', count(*) FILTER (WHERE industry IS NULL), (SELECT n FROM totals) FROM spelled
UNION ALL SELECT 'stock_prices', 'ticker', count(*) FILTER (WHERE ticker IS NULL), (SELECT n FROM feed) FROM stock_prices
UNION ALL SELECT 'stock_prices', 'open', count(*) FILTER (WHERE open IS NULL), (SELECT n FROM feed) FROM stock_prices
UNION ALL SELECT 'stock_prices', 'close', count(*) FILTER (WHERE close IS NULL), (SELECT n FROM feed) FROM stock_prices
UNION ALL SELECT 'stock_prices', 'adj_close', count(*) FILTER (WHERE adj_close IS NULL), (SELECT n FROM feed) FROM stock_prices
UNION ALL SELECT 'stock_prices', 'low', count(*) FILTER (WHERE low IS NULL), (SELECT n FROM feed) FROM stock_prices
UNION ALL SELECT 'stock_prices', 'high', count(*) FILTER (WHERE high IS NULL), (SELECT n FROM feed) FROM stock_prices
UNION ALL SELECT 'stock_prices', 'volume', count(*) FILTER (WHERE volume IS NULL), (SELECT n FROM feed) FROM stock_prices
UNION ALL SELECT 'stock_prices', 'date', count(*) FILTER (WHERE date IS NULL), (SELECT n FROM feed) FROM stock_prices
UNION ALL SELECT 'stock_prices', 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL), (SELECT n FROM feed) FROM stock_prices
