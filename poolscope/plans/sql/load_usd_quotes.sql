SELECT symbol, minute, min(price) AS price, CAST(count(DISTINCT price) AS INTEGER) AS n_quotes
FROM usd_quotes WHERE price IS NOT NULL GROUP BY symbol, minute
