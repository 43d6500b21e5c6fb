SELECT symbol, trade_date, daily_close, bb_middle, bb_upper, bb_lower, bb_position FROM ind
