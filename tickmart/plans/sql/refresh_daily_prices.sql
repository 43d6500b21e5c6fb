-- Target from loads before 2024-03-01, refreshed from H - 5 days with all loads.
WITH t_clean AS (SELECT * FROM clean WHERE source_load_ts < TIMESTAMP '2024-03-01 00:00:00'),
t_raw AS (
    SELECT * FROM t_clean
    QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY source_load_ts, load_batch_id, line_no) = 1
),
t_daily AS (
    SELECT symbol, trade_date, daily_open, daily_high, daily_low, daily_close, daily_volume, num_bars,
           round_exact((daily_close - daily_open) / NULLIF(daily_open, 0) * 100, 4) AS daily_return_pct
    FROM (
        SELECT symbol, CAST(datetime AS DATE) AS trade_date,
               arg_min(round_exact(open, 4), datetime) FILTER (WHERE open IS NOT NULL) AS daily_open,
               max(round_exact(high, 4)) AS daily_high, min(round_exact(low, 4)) AS daily_low,
               arg_max(round_exact(close, 4), datetime) FILTER (WHERE close IS NOT NULL) AS daily_close,
               CAST(sum(CAST(volume AS BIGINT)) AS BIGINT) AS daily_volume, count(*) AS num_bars
        FROM t_raw GROUP BY 1, 2)
),
h AS (SELECT max(trade_date) - INTERVAL 5 DAY AS cutoff FROM t_daily),
fresh AS (
    SELECT symbol, trade_date, daily_open, daily_high, daily_low, daily_close, daily_volume, num_bars, daily_return_pct
    FROM (
        SELECT symbol, CAST(trade_datetime AS DATE) AS trade_date,
               arg_min(open_price, trade_datetime) FILTER (WHERE open_price IS NOT NULL) AS daily_open,
               max(high_price) AS daily_high, min(low_price) AS daily_low,
               arg_max(close_price, trade_datetime) FILTER (WHERE close_price IS NOT NULL) AS daily_close,
               CAST(sum(volume) AS BIGINT) AS daily_volume, count(*) AS num_bars,
               round_exact((arg_max(close_price, trade_datetime) FILTER (WHERE close_price IS NOT NULL)
                            - arg_min(open_price, trade_datetime) FILTER (WHERE open_price IS NOT NULL))
                           / NULLIF(arg_min(open_price, trade_datetime) FILTER (WHERE open_price IS NOT NULL), 0) * 100, 4)
                   AS daily_return_pct
        FROM stg WHERE trade_datetime >= (SELECT cutoff FROM h) GROUP BY 1, 2)
)
SELECT * FROM t_daily WHERE (symbol, trade_date) NOT IN (SELECT (symbol, trade_date) FROM fresh)
UNION ALL
SELECT * FROM fresh
