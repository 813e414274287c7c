WITH last_events AS (
    SELECT * FROM (@order_events)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_seq DESC) = 1
), surviving_orders AS (
    SELECT new.* FROM last_events WHERE op <> 'd'
    UNION ALL
    SELECT * FROM base_orders ANTI JOIN last_events USING (order_id)
), products AS (
    SELECT product_id AS product_key, after_row AS product FROM product_envelopes
    WHERE source_db = 'ecommerce' AND source_table = 'products' AND op IN ('r', 'c', 'u', 'd')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY log_seq DESC) = 1 AND op <> 'd'
)
SELECT order_id, product_id, quantity, total_amount, status,
       product_key IS NOT NULL AS product_known,
       product.title, product.category, product.list_price, product.active
FROM surviving_orders LEFT JOIN products ON product_key = product_id
