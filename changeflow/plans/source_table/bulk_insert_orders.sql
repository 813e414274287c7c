WITH accepted AS (
    SELECT * FROM (@checked_inserts) WHERE len(reasons) = 0
), in_use AS (
    SELECT order_id FROM accepted UNION ALL SELECT order_id FROM source_orders
)
SELECT request_id,
       coalesce(order_id, (SELECT coalesce(max(order_id), 0) FROM in_use)
                + row_number() OVER (PARTITION BY order_id ORDER BY request_id)) AS order_id,
       user_id, product_id, quantity,
       CAST(price AS DECIMAL(10, 2)) AS price,
       CAST(total_amount AS DECIMAL(12, 2)) AS total_amount,
       status, payment_method, created_at, updated_at
FROM accepted
