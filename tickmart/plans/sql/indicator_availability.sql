SELECT symbol, count(*) AS rows,
       count(ema_20) > 0 AS has_ema_20, count(ema_50) > 0 AS has_ema_50, count(ema_200) > 0 AS has_ema_200,
       count(bb_upper) > 0 AS has_bb_upper, count(rsi_14) > 0 AS has_rsi_14, count(macd_line) > 0 AS has_macd_line
FROM feat GROUP BY symbol
