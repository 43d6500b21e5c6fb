SELECT symbol, count(*) AS bars FROM raw GROUP BY symbol
