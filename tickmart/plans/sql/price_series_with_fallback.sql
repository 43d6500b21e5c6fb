-- Uses the refreshed daily table as D.
WITH t_clean AS (SELECT * FROM clean WHERE source_load_ts < TIMESTAMP '2024-03-01 00:00:00'),
t_raw AS (
    SELECT * FROM t_clean
    QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY source_load_ts, load_batch_id, line_no) = 1
),
t_daily AS (
    SELECT symbol, CAST(datetime AS DATE) AS trade_date,
           arg_max(round_exact(close, 4), datetime) FILTER (WHERE close IS NOT NULL) AS daily_close
    FROM t_raw GROUP BY 1, 2
),
h AS (SELECT max(trade_date) - INTERVAL 5 DAY AS cutoff FROM t_daily),
fresh AS (
    SELECT symbol, CAST(trade_datetime AS DATE) AS trade_date,
           arg_max(close_price, trade_datetime) FILTER (WHERE close_price IS NOT NULL) AS daily_close
    FROM stg WHERE trade_datetime >= (SELECT cutoff FROM h) GROUP BY 1, 2
),
d AS (
    SELECT * FROM t_daily WHERE (symbol, trade_date) NOT IN (SELECT (symbol, trade_date) FROM fresh)
    UNION ALL SELECT * FROM fresh
)
SELECT symbol, CAST(trade_date AS TIMESTAMP) AS x, daily_close AS y, 'daily' AS source
FROM d WHERE symbol IN (SELECT symbol FROM raw)
UNION ALL
SELECT symbol, datetime AS x, close AS y, 'raw' AS source
FROM raw WHERE symbol NOT IN (SELECT symbol FROM d)
