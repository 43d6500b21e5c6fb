-- Input tables of the data set (no built table exists before a store job runs).
SELECT * FROM (VALUES ('bar_batches', false), ('vendor_wide', false), ('symbol_registry', false),
                      ('user_stocks', false), ('stock_changes', false), ('legacy_watchlist', false),
                      ('legacy_holdings', false), ('analyst_questions', false)) AS t(table_name, is_built)
