SELECT symbol, datetime, open, high, low, close, volume
FROM raw
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) = 1
