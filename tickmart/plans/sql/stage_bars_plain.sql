-- Renamed raw bars, values unchanged.
SELECT symbol, datetime AS trade_datetime, open AS open_price, high AS high_price, low AS low_price,
       close AS close_price, volume
FROM raw
