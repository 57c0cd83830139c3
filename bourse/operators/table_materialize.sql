SELECT * FROM ticker_years
