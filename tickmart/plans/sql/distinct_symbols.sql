SELECT DISTINCT symbol FROM feat ORDER BY symbol
