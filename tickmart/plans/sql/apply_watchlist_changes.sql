-- Edits deduplicated by change_id; the latest edit per trimmed upper-case key decides.
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM stock_changes),
n AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS k, * FROM ch
    WHERE action IN ('add_or_update', 'add_to_watchlist', 'update_holding', 'remove', 'remove_from_watchlist', 'remove_holding')
),
last AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY k ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT symbol, quantity, avg_cost, tags, note, updated_at FROM user_stocks WHERE symbol NOT IN (SELECT k FROM last)
UNION ALL
SELECT k,
       CASE WHEN action = 'add_to_watchlist' THEN 0.0 ELSE coalesce(quantity, 0.0) END,
       CASE WHEN action = 'add_to_watchlist' THEN NULL
            WHEN action = 'update_holding' THEN avg_cost
            WHEN avg_cost = 0 THEN NULL ELSE avg_cost END,
       CASE WHEN action = 'update_holding' THEN '' ELSE coalesce(tags, '') END,
       CASE WHEN action = 'update_holding' THEN '' ELSE coalesce(note, '') END,
       changed_at
FROM last WHERE action IN ('add_or_update', 'add_to_watchlist', 'update_holding')
