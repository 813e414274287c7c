order_id, user_id AS user_key, product_id AS product_key, date_key AS time_key, quantity, price,
total_amount, status_key, payment_method_key, created_at
