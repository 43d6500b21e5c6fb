SELECT symbol, trade_date, daily_return_pct, avg_gain_14, avg_loss_14, rsi_14 FROM ind
