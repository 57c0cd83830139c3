SELECT f.ticker, f.date, v.n_versions AS versions, f.deliveries, f.close AS first_close, l.close AS last_close
FROM ordered f
JOIN ordered l ON l.ticker = f.ticker AND l.date = f.date AND l.last_rn = 1
JOIN versions v ON v.ticker = f.ticker AND v.date = f.date
WHERE f.first_rn = 1 AND v.n_versions >= 2
