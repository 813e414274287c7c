LEFT JOIN dim_date ON full_date = CAST(created_at AS DATE)
LEFT JOIN dim_order_status ON status_name = status
LEFT JOIN dim_payment_method ON method_name = payment_method
