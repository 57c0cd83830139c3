SELECT DISTINCT ticker, name FROM merged
