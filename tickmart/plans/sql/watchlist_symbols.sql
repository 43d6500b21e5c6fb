SELECT symbol FROM user_stocks WHERE quantity = 0 OR quantity IS NULL
