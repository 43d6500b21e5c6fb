SELECT symbol, trade_date, daily_close, highest_high_14, lowest_low_14, stoch_k, stoch_d FROM ind
