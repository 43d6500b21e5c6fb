SELECT symbol, quantity, avg_cost, updated_at FROM user_stocks WHERE quantity > 0
