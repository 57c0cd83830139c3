SELECT ticker, exchange, name, sector, industry FROM kept
