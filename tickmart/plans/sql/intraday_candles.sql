SELECT symbol, datetime, open, high, low, close, volume,
       CASE WHEN open > close THEN 'down' ELSE 'up' END AS bar_direction
FROM raw ORDER BY symbol, datetime
