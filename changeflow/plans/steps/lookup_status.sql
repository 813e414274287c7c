SELECT order_id, status AS lookup_value, status_key
FROM lake_orders LEFT JOIN dim_order_status ON status_name = status
