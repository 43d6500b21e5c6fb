-- True range, 14-row ATR and bands at 2 ATR around the 20-row mean close.
WITH t AS (
    SELECT symbol, trade_date, daily_close,
           greatest(daily_high - daily_low,
                    abs(daily_high - lag(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date)),
                    abs(daily_low - lag(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date))) AS true_range
    FROM daily
),
a AS (
    SELECT symbol, trade_date, true_range,
           avg(true_range) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr_14,
           CAST(sum(CAST(daily_close AS DECIMAL(18,4))) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS DOUBLE)
             / count(daily_close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS atr_middle
    FROM t
)
SELECT *, atr_middle + 2 * atr_14 AS atr_upper, atr_middle - 2 * atr_14 AS atr_lower FROM a
