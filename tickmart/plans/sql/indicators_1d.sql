-- Daily indicator table (num_bars dropped).
SELECT symbol, trade_date, daily_open, daily_high, daily_low, daily_close, daily_volume, daily_return_pct,
       ema_20, ema_50, ema_200, rsi_14, macd_line, signal_line, macd_histogram,
       bb_middle, bb_upper, bb_lower, bb_position, stoch_k, stoch_d
FROM feat
