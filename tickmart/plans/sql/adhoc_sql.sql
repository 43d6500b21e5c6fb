-- The default free-SQL text, run as is.
SELECT symbol, count(*) AS landed_rows, count(DISTINCT load_batch_id) AS loads,
       min(datetime) AS first_bar, max(datetime) AS last_bar
FROM bar_batches GROUP BY symbol
