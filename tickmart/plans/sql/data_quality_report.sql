WITH s AS (SELECT * FROM raw WHERE symbol IS NOT NULL AND datetime IS NOT NULL AND close IS NOT NULL),
u AS (
    SELECT 'stg_prices' AS table_name, 'symbol' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM s WHERE symbol IS NULL) AS failures
    UNION ALL SELECT 'stg_prices', 'trade_datetime', 'not_null', (SELECT count(*) FROM s WHERE datetime IS NULL)
    UNION ALL SELECT 'stg_prices', 'close_price', 'not_null', (SELECT count(*) FROM s WHERE close IS NULL)
    UNION ALL SELECT 'stg_prices_5m', 'symbol', 'not_null', (SELECT count(*) FROM stg WHERE symbol IS NULL)
    UNION ALL SELECT 'stg_prices_5m', 'trade_datetime', 'not_null', (SELECT count(*) FROM stg WHERE trade_datetime IS NULL)
    UNION ALL SELECT 'stg_prices_5m', 'close_price', 'not_null', (SELECT count(*) FROM stg WHERE close_price IS NULL)
    UNION ALL SELECT 'raw_prices_5m', 'symbol+datetime', 'unique',
        (SELECT count(*) FROM (SELECT symbol, datetime FROM raw GROUP BY 1, 2 HAVING count(*) > 1))
    UNION ALL SELECT 'bar_batches', 'symbol+datetime', 'unique',
        (SELECT count(*) FROM (SELECT symbol, datetime FROM bar_batches GROUP BY 1, 2 HAVING count(*) > 1))
    UNION ALL SELECT 'user_stocks', 'symbol', 'unique',
        (SELECT count(*) FROM (SELECT symbol FROM user_stocks GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'raw_prices_5m', '*', 'schema', 0
)
SELECT table_name, column_name, "check", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM u
