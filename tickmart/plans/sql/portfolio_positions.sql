WITH latest AS (
    SELECT symbol, close FROM raw QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) = 1
),
p AS (
    SELECT h.symbol, h.quantity, h.avg_cost, h.updated_at, l.close,
           round_even(h.quantity * coalesce(l.close, 0) * 100, 0) / 100 AS market_value
    FROM user_stocks h LEFT JOIN latest l ON h.symbol = l.symbol
    WHERE h.quantity > 0
)
SELECT symbol, quantity, avg_cost, updated_at, close, market_value,
       round_even((market_value - quantity * avg_cost) * 100, 0) / 100 AS unrealized_pnl,
       close IS NULL AS price_missing
FROM p
