WITH latest AS (
    SELECT symbol, close FROM raw QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) = 1
),
p AS (
    SELECT round_even(h.quantity * coalesce(l.close, 0) * 100, 0) / 100 AS market_value, l.close IS NULL AS price_missing
    FROM user_stocks h LEFT JOIN latest l ON h.symbol = l.symbol
    WHERE h.quantity > 0
)
SELECT count(*) AS positions, coalesce(sum(market_value), 0.0) AS total_market_value,
       '$' || format('{:,.2f}', coalesce(sum(market_value), 0.0)) AS total_text,
       coalesce(bool_or(price_missing), false) AS any_price_missing
FROM p
