SELECT symbol, CASE WHEN coalesce(quantity, 0) > 0 THEN 'Holding' ELSE 'Watchlist' END AS type,
       coalesce(quantity, 0.0) AS quantity, avg_cost, coalesce(tags, '') AS tags, coalesce(note, '') AS note,
       updated_at, coalesce(quantity, 0) > 0 AS is_holding
FROM user_stocks
