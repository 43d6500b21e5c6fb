-- Last 30 calendar days per symbol (summary_text wording is free and not stated here).
WITH r AS (
    SELECT *, max(trade_date) OVER (PARTITION BY symbol) AS l FROM feat
),
w AS (SELECT * FROM r WHERE trade_date > l - INTERVAL 30 DAY)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS trading_days,
       arg_min(daily_open, trade_date) FILTER (WHERE daily_open IS NOT NULL) AS period_open,
       arg_max(daily_close, trade_date) FILTER (WHERE daily_close IS NOT NULL) AS period_close,
       (arg_max(daily_close, trade_date) FILTER (WHERE daily_close IS NOT NULL)
        - arg_min(daily_open, trade_date) FILTER (WHERE daily_open IS NOT NULL))
       / NULLIF(arg_min(daily_open, trade_date) FILTER (WHERE daily_open IS NOT NULL), 0) * 100 AS period_return_pct,
       max(daily_high) AS period_high, min(daily_low) AS period_low,
       CAST(sum(daily_volume) AS BIGINT) AS total_volume, avg(rsi_14) AS avg_rsi_14,
       arg_max(rsi_14, trade_date) AS last_rsi_14, arg_max(bb_position, trade_date) AS last_bb_position
FROM w GROUP BY symbol
