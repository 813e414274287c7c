SELECT @order_columns, change_ms, coalesce(deleted, false) AS deleted
FROM (@order_records)
WHERE order_id IS NOT NULL AND change_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY change_ms DESC, record_partition DESC, record_offset DESC) = 1
