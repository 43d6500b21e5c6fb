-- Configured symbols plus watchlist symbols (quantity 0 or NULL), exact strings.
SELECT symbol, bool_or(in_registry) AS in_registry FROM (
    SELECT symbol, true AS in_registry FROM symbol_registry
    UNION ALL
    SELECT symbol, false FROM user_stocks WHERE quantity = 0 OR quantity IS NULL
) GROUP BY symbol
