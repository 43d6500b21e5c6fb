SELECT symbol, trade_date, daily_close, ema_20, ema_50, ema_200 FROM ind
