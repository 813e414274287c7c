SELECT DISTINCT @order_columns, op, change_ms FROM (@order_records) WHERE order_id IS NOT NULL
