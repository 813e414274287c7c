SELECT order_id, total_amount, updated_at FROM (@updated_orders)
