SELECT symbol, trade_date, daily_close AS latest_close, daily_return_pct,
       coalesce(printf('%.1f', rsi_14), 'N/A') AS rsi_text,
       coalesce(printf('%.2f', bb_position), 'N/A') AS bb_text,
       rsi_signal, bb_signal, macd_signal,
       CASE WHEN rsi_signal IS NULL AND bb_signal IS NULL AND macd_signal IS NULL THEN ['none']
            ELSE list_filter([rsi_signal, bb_signal, macd_signal], lambda s: s IS NOT NULL) END AS signals
FROM (
    SELECT *,
           CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END AS rsi_signal,
           CASE WHEN bb_position > 1 THEN 'above_upper' WHEN bb_position < -1 THEN 'below_lower' END AS bb_signal,
           CASE WHEN macd_histogram > 0 THEN 'bullish' WHEN macd_histogram <= 0 THEN 'bearish' END AS macd_signal
    FROM feat
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
)
