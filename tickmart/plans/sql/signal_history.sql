SELECT symbol, trade_date, rsi_signal, bb_signal, macd_signal,
       CAST((rsi_signal IS NOT NULL)::INT + (bb_signal IS NOT NULL)::INT + (macd_signal IS NOT NULL)::INT AS INTEGER) AS signal_count
FROM (
    SELECT symbol, trade_date,
           CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END AS rsi_signal,
           CASE WHEN bb_position > 1 THEN 'above_upper' WHEN bb_position < -1 THEN 'below_lower' END AS bb_signal,
           CASE WHEN macd_histogram > 0 THEN 'bullish' WHEN macd_histogram <= 0 THEN 'bearish' END AS macd_signal
    FROM feat
)
