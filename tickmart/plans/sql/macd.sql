SELECT symbol, trade_date, daily_close, macd_line, signal_line, CASE WHEN abs(macd_line - signal_line) < 1e-13 * abs(ema_20) THEN 0 ELSE macd_line - signal_line END AS macd_histogram FROM ind
