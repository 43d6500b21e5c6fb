WITH u AS (
    SELECT 'raw_prices_5m' AS model, 'unique' AS "check",
           (SELECT count(*) FROM (SELECT symbol, datetime FROM raw GROUP BY 1, 2 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'fct_daily_prices', 'unique',
           (SELECT count(*) FROM (SELECT symbol, trade_date FROM daily GROUP BY 1, 2 HAVING count(*) > 1))
    UNION ALL SELECT 'fct_indicators_1d', 'unique',
           (SELECT count(*) FROM (SELECT symbol, trade_date FROM feat GROUP BY 1, 2 HAVING count(*) > 1))
    UNION ALL SELECT 'raw_prices_5m', 'open_positive', (SELECT count(*) FROM raw WHERE open <= 0)
    UNION ALL SELECT 'raw_prices_5m', 'high_positive', (SELECT count(*) FROM raw WHERE high <= 0)
    UNION ALL SELECT 'raw_prices_5m', 'low_positive', (SELECT count(*) FROM raw WHERE low <= 0)
    UNION ALL SELECT 'raw_prices_5m', 'close_positive', (SELECT count(*) FROM raw WHERE close <= 0)
    UNION ALL SELECT 'raw_prices_5m', 'volume_nonnegative', (SELECT count(*) FROM raw WHERE volume < 0)
    UNION ALL SELECT 'raw_prices_5m', 'high_ge_low', (SELECT count(*) FROM raw WHERE high < low)
    UNION ALL SELECT 'raw_prices_5m', 'high_ge_open_close', (SELECT count(*) FROM raw WHERE high < open OR high < close)
    UNION ALL SELECT 'raw_prices_5m', 'low_le_open_close', (SELECT count(*) FROM raw WHERE low > open OR low > close)
    UNION ALL SELECT 'fct_daily_prices', 'num_bars_positive', (SELECT count(*) FROM daily WHERE num_bars <= 0)
    UNION ALL SELECT 'fct_indicators_1d', 'rsi_in_0_100', (SELECT count(*) FROM feat WHERE rsi_14 < 0 OR rsi_14 > 100)
    UNION ALL SELECT 'fct_indicators_1d', 'stoch_k_in_0_100', (SELECT count(*) FROM feat WHERE stoch_k < 0 OR stoch_k > 100)
)
SELECT model, "check", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM u
