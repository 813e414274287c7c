order_id, user_id, product_id, quantity, price, total_amount, status, payment_method,
created_at, updated_at
