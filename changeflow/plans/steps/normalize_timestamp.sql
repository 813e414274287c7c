SELECT order_id, created_at FROM (@lake)
