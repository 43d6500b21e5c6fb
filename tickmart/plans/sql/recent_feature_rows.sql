SELECT symbol, CAST(rank AS INTEGER) AS rank, trade_date, daily_close, daily_return_pct, ema_20, ema_50, rsi_14, macd_line, bb_position
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rank FROM feat)
WHERE rank <= 10
