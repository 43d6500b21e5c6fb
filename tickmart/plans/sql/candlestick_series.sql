SELECT symbol, trade_date, daily_open, daily_high, daily_low, daily_close, daily_volume,
       ema_20, ema_50, ema_200, bb_upper, bb_lower, rsi_14, macd_line, signal_line, macd_histogram,
       CASE WHEN daily_open > daily_close THEN 'down' ELSE 'up' END AS bar_direction,
       CASE WHEN macd_histogram < 0 THEN 'down' ELSE 'up' END AS hist_direction
FROM feat ORDER BY symbol, trade_date
