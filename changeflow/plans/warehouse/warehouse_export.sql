SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS order_month,
       order_id, user_key, product_key, full_date, quantity, price, total_amount,
       status_name, method_name, created_at
FROM (@named_facts)
