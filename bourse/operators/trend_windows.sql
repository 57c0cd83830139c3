SELECT ticker, start_year, years, pct_changes FROM windows
