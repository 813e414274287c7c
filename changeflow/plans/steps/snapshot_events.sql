SELECT 'r' AS op, 1749945600000 AS ts_ms, 'ecommerce' AS source_db, 'orders' AS source_table, *
FROM source_orders
