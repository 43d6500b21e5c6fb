-- Final raw bar table: first arrival per (symbol, datetime).
SELECT * FROM raw
