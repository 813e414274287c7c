WITH flat AS (
    SELECT @wire_columns, 'r' AS __op, 1749945600000 AS __ts_ms, 'false' AS __deleted
    FROM source_orders image
)
SELECT 'ecommerce.ecommerce.orders' AS topic,
       '{"order_id":' || order_id || '}' AS record_key,
       to_json(flat)::VARCHAR AS record_value,
       *
FROM flat
