-- Daily OHLCV with bar count and open-to-close return.
SELECT symbol, trade_date, daily_open, daily_high, daily_low, daily_close, daily_volume, num_bars, daily_return_pct
FROM daily
