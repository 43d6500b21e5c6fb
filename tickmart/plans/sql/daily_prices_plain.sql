-- Daily OHLCV from unrounded bars with a 20-row mean of the close.
SELECT *, avg(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ema_20
FROM (
    SELECT symbol, CAST(datetime AS DATE) AS trade_date,
           arg_min(open, datetime) FILTER (WHERE open IS NOT NULL) AS daily_open,
           max(high) AS daily_high, min(low) AS daily_low,
           arg_max(close, datetime) FILTER (WHERE close IS NOT NULL) AS daily_close,
           sum(volume) AS daily_volume
    FROM raw GROUP BY 1, 2
)
