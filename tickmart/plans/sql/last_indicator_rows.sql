SELECT symbol, trade_date, CAST(rank AS INTEGER) AS rank, daily_close, ema_20, ema_50, rsi_14, macd_line, bb_position, stoch_k
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rank FROM feat)
WHERE rank <= 10 ORDER BY symbol, trade_date
