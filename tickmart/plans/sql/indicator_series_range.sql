SELECT * FROM feat
WHERE symbol = 'NOVX' AND trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
ORDER BY trade_date
