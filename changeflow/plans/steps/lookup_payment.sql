SELECT order_id, payment_method AS lookup_value, payment_method_key
FROM lake_orders LEFT JOIN dim_payment_method ON method_name = payment_method
